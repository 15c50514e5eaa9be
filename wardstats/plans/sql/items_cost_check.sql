-- Charges whose items cost is missing or differs from their priced item uses, or that have uses without one price.
WITH price AS (SELECT adprc_no, item_code, max(unit_price) AS unit_price FROM item_use_price
               WHERE unit_price IS NOT NULL GROUP BY ALL HAVING count(DISTINCT unit_price) = 1),
used AS (SELECT u.adprc_no, round(sum(CAST(it_qty_used AS DECIMAL(10, 0)) * unit_price), 2) AS cost,
                count(*) FILTER (it_qty_used IS NULL OR unit_price IS NULL) AS unpriced
         FROM (SELECT DISTINCT * FROM item_treatment) u LEFT JOIN price USING (adprc_no, item_code) GROUP BY ALL),
checked AS (SELECT c.*, CAST(coalesce(cost, 0) AS DECIMAL(18, 2)) AS priced_cost, coalesce(unpriced, 0) AS unpriced_uses
            FROM (SELECT DISTINCT * FROM adm_prc) c LEFT JOIN used USING (adprc_no))
SELECT adprc_no, adprc_date_time, adm_no, proc_code, adprc_items_cost, priced_cost, unpriced_uses,
       adprc_items_cost - priced_cost AS difference
FROM checked WHERE adprc_items_cost IS DISTINCT FROM priced_cost OR unpriced_uses > 0
