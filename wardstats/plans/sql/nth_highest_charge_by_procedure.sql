-- Within each procedure, the charges holding the 3rd highest distinct total.
WITH c AS (SELECT *, CAST(adprc_pat_cost + adprc_items_cost AS DECIMAL(8, 2)) AS total
           FROM (SELECT DISTINCT * FROM adm_prc) WHERE proc_code IS NOT NULL),
v AS (SELECT DISTINCT proc_code, total FROM c WHERE total IS NOT NULL),
r AS (SELECT proc_code, total, dense_rank() OVER (PARTITION BY proc_code ORDER BY total DESC) AS k FROM v)
SELECT c.proc_code, c.adprc_no, c.adm_no, c.total AS total_cost
FROM c JOIN r ON r.proc_code = c.proc_code AND r.total = c.total WHERE r.k = 3
