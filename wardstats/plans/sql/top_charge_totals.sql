-- Charges with at most 10 distinct totals above their own, and that count.
WITH c AS (SELECT *, CAST(adprc_pat_cost + adprc_items_cost AS DECIMAL(8, 2)) AS total
           FROM (SELECT DISTINCT * FROM adm_prc)),
g AS (SELECT c.*, (SELECT count(DISTINCT c2.total) FROM c c2 WHERE c2.total > c.total) AS greater
      FROM c WHERE c.total IS NOT NULL
        AND c.total >= (SELECT min(total) FROM (SELECT DISTINCT total FROM c WHERE total IS NOT NULL
                                                ORDER BY total DESC LIMIT 11)))
SELECT adprc_no, adm_no, proc_code, total AS total_cost, greater FROM g WHERE greater <= 10
