-- Discharged stays whose stored bill differs from 50.00 plus their charges.
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, sum(adprc_pat_cost + adprc_items_cost) AS charged FROM charges GROUP BY adm_no),
b AS (
    SELECT a.adm_no, a.adm_total_cost AS stored_total,
           CAST(50.00 + coalesce(s.charged, 0) AS DECIMAL(14, 2)) AS computed_total
    FROM (SELECT DISTINCT * FROM admission) a LEFT JOIN per_stay s ON s.adm_no = a.adm_no
    WHERE a.adm_discharge IS NOT NULL)
SELECT adm_no, stored_total, computed_total, CAST(computed_total - stored_total AS DECIMAL(15, 2)) AS difference
FROM b WHERE stored_total IS DISTINCT FROM computed_total
