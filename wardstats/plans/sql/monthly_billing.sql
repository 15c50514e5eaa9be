-- Per discharge month: closed stays, their charges, billed total and mean bill (half away from zero).
WITH c AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, count(*) AS charges, sum(adprc_pat_cost + adprc_items_cost) AS charged FROM c GROUP BY adm_no),
b AS (SELECT strftime(s.adm_discharge, '%Y-%m') AS month, coalesce(p.charges, 0) AS charges,
             50.00 + coalesce(p.charged, 0) AS bill
      FROM (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL) s LEFT JOIN per_stay p ON p.adm_no = s.adm_no),
m AS (SELECT month, count(*) AS stays, CAST(sum(charges) AS BIGINT) AS charges,
             CAST(sum(bill) AS DECIMAL(20, 2)) AS billed FROM b GROUP BY month)
SELECT month, stays, charges, billed,
       CAST(CAST(sign(billed) * ((2 * abs(CAST(billed * 100 AS BIGINT)) + stays) // (2 * stays)) AS DECIMAL(20, 0)) / 100
            AS DECIMAL(14, 2)) AS mean_bill
FROM m
