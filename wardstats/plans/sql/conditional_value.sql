-- Each stay's bill: the admin fee alone without charges, else the fee plus the charges.
WITH s AS (SELECT adm_no, sum(adprc_pat_cost + adprc_items_cost) AS charged FROM (SELECT DISTINCT * FROM adm_prc)
           GROUP BY adm_no)
SELECT a.adm_no, CAST(CASE WHEN s.charged IS NULL THEN 50.00 ELSE 50.00 + s.charged END AS DECIMAL(14, 2)) AS bill
FROM (SELECT DISTINCT adm_no FROM admission) a LEFT JOIN s ON s.adm_no = a.adm_no
