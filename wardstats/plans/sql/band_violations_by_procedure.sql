-- Charges above 1.2 or below 0.8 times standard cost, per catalogued procedure.
WITH c AS (SELECT DISTINCT * FROM adm_prc),
j AS (SELECT c.proc_code, c.adprc_pat_cost AS cost, p.proc_std_cost AS std FROM c JOIN proc_catalog p USING (proc_code))
SELECT proc_code, count(*) AS charges,
       CAST(sum(CASE WHEN cost > std * 1.2 THEN 1 ELSE 0 END) AS BIGINT) AS above,
       CAST(sum(CASE WHEN cost < std * 0.8 THEN 1 ELSE 0 END) AS BIGINT) AS below,
       CAST(sum(CASE WHEN cost > std * 1.2 OR cost < std * 0.8 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS outside_share
FROM j GROUP BY proc_code
