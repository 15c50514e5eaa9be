-- Charges outside the price band per supervising doctor of the stay.
WITH c AS (SELECT DISTINCT * FROM adm_prc), a AS (SELECT DISTINCT * FROM admission),
j AS (SELECT a.doctor_id, c.adprc_pat_cost AS cost, p.proc_std_cost AS std
      FROM c JOIN proc_catalog p ON p.proc_code = c.proc_code JOIN a ON a.adm_no = c.adm_no
      WHERE a.doctor_id IS NOT NULL)
SELECT doctor_id, count(*) AS charges,
       CAST(sum(CASE WHEN cost > std * 1.2 THEN 1 ELSE 0 END) AS BIGINT) AS above,
       CAST(sum(CASE WHEN cost < std * 0.8 THEN 1 ELSE 0 END) AS BIGINT) AS below
FROM j GROUP BY doctor_id
