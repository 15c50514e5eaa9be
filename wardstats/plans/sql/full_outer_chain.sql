-- Item uses, charges and price-list entries chained by full outer joins.
WITH u AS (SELECT t.adprc_no, t.item_code, t.it_qty_used FROM item_treatment t JOIN item i ON i.item_code = t.item_code),
c AS (SELECT adprc_no AS charge_no, proc_code AS charge_proc FROM (SELECT DISTINCT * FROM adm_prc)),
j AS (SELECT * FROM u FULL OUTER JOIN c ON c.charge_no = u.adprc_no)
SELECT p.proc_code, p.proc_name, j.charge_no, j.adprc_no, j.item_code, j.it_qty_used
FROM j FULL OUTER JOIN proc_catalog p ON p.proc_code = j.charge_proc
