-- Charges, distinct non-null totals, and charges with a null total.
WITH c AS (SELECT *, adprc_pat_cost + adprc_items_cost AS total FROM (SELECT DISTINCT * FROM adm_prc))
SELECT count(*) AS charges, count(DISTINCT total) AS totals,
       CAST(sum(CASE WHEN total IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_totals
FROM c
