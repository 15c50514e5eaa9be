-- Each stay's bill: 50.00 plus patient and item costs of its distinct charges.
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, count(*) AS charges, sum(adprc_pat_cost + adprc_items_cost) AS charged
             FROM charges GROUP BY adm_no)
SELECT a.adm_no, coalesce(s.charges, 0) AS charges,
       CAST(50.00 + coalesce(s.charged, 0) AS DECIMAL(14, 2)) AS adm_total_cost
FROM (SELECT DISTINCT * FROM admission) a LEFT JOIN per_stay s ON s.adm_no = a.adm_no
