-- Item uses, distinct items and quantity per supplying cost centre.
SELECT i.cc_code, cc.cc_title, count(*) AS uses, count(DISTINCT t.item_code) AS items,
       CAST(coalesce(sum(t.it_qty_used), 0) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM item_treatment) t
JOIN item i ON i.item_code = t.item_code
JOIN costcentre cc ON cc.cc_code = i.cc_code
GROUP BY i.cc_code, cc.cc_title
