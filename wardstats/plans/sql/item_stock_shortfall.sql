-- Items whose stock is below the largest quantity used in one charge.
WITH m AS (SELECT item_code, max(it_qty_used) AS max_qty_used FROM item_treatment GROUP BY item_code)
SELECT i.item_code, i.item_description, i.item_stock, m.max_qty_used,
       CAST(m.max_qty_used - i.item_stock AS INTEGER) AS shortfall
FROM item i JOIN m ON m.item_code = i.item_code
WHERE i.item_stock IS NOT NULL AND m.max_qty_used > i.item_stock
