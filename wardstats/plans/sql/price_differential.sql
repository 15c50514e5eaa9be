-- Mean patient charge minus standard cost per charged procedure, rounded half away from zero
-- in integer cents: with d = total - n * std in cents, the answer is sign(d) * round(|d| / n).
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
per_proc AS (SELECT proc_code, sum(adprc_pat_cost) AS total, count(adprc_pat_cost) AS n
             FROM charges GROUP BY proc_code),
d AS (SELECT p.*, g.n, CAST((g.total - g.n * p.proc_std_cost) * 100 AS BIGINT) AS dc
      FROM per_proc g JOIN proc_catalog p ON p.proc_code = g.proc_code)
SELECT proc_code, proc_name, proc_description, proc_time, proc_std_cost,
       CAST(CAST(sign(dc) * ((2 * abs(dc) + n) // (2 * n)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2))
         AS "Procedure Price Differential"
FROM d
ORDER BY proc_code
