-- Mean patient charge minus standard cost per procedure, rounded half away from zero in integer cents.
WITH g AS (SELECT proc_code, sum(adprc_pat_cost) AS total, count(adprc_pat_cost) AS n
           FROM (SELECT DISTINCT * FROM adm_prc) GROUP BY proc_code),
d AS (SELECT g.proc_code, g.n, CAST((g.total - g.n * p.proc_std_cost) * 100 AS BIGINT) AS dc
      FROM g JOIN proc_catalog p ON p.proc_code = g.proc_code)
SELECT proc_code, CAST(CAST(sign(dc) * ((2 * abs(dc) + n) // (2 * n)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2)) AS differential
FROM d
