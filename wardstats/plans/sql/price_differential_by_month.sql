-- Monthly mean patient charge minus standard cost, rounded half away from zero in integer cents.
WITH c AS (SELECT DISTINCT * FROM adm_prc),
g AS (SELECT proc_code, strftime(adprc_date_time, '%Y-%m') AS month, count(*) AS charges,
             sum(adprc_pat_cost) AS total, count(adprc_pat_cost) AS n FROM c GROUP BY 1, 2),
d AS (SELECT g.*, CAST((g.total - g.n * p.proc_std_cost) * 100 AS BIGINT) AS dc
      FROM g JOIN proc_catalog p ON p.proc_code = g.proc_code)
SELECT proc_code, month, charges,
       CAST(CAST(sign(dc) * ((2 * abs(dc) + n) // (2 * n)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2)) AS differential
FROM d
