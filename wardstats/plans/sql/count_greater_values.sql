-- The 11 largest distinct charge totals with the number of distinct totals above each.
WITH t AS (SELECT DISTINCT CAST(adprc_pat_cost + adprc_items_cost AS DECIMAL(8, 2)) AS total_cost FROM adm_prc
           WHERE adprc_pat_cost + adprc_items_cost IS NOT NULL)
SELECT total_cost, CAST(row_number() OVER (ORDER BY total_cost DESC) - 1 AS BIGINT) AS greater
FROM t ORDER BY total_cost DESC LIMIT 11
