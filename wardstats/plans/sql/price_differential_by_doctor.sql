-- Mean patient charge minus standard cost per supervising doctor and procedure.
WITH c AS (SELECT DISTINCT * FROM adm_prc), a AS (SELECT DISTINCT * FROM admission),
g AS (SELECT a.doctor_id, c.proc_code, count(*) AS charges, sum(c.adprc_pat_cost) AS total,
             count(c.adprc_pat_cost) AS n
      FROM c JOIN a ON a.adm_no = c.adm_no WHERE a.doctor_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT g.*, CAST((g.total - g.n * p.proc_std_cost) * 100 AS BIGINT) AS dc
      FROM g JOIN proc_catalog p ON p.proc_code = g.proc_code)
SELECT doctor_id, proc_code, charges,
       CAST(CAST(sign(dc) * ((2 * abs(dc) + n) // (2 * n)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2)) AS differential
FROM d
