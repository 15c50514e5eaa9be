-- Largest quantity of each item per procedure, with '---' placeholders.
WITH uses AS (
    SELECT it.adprc_no, it.item_code, i.item_description, it.it_qty_used
    FROM item_treatment it JOIN item i ON i.item_code = it.item_code),
charges AS (SELECT DISTINCT * FROM adm_prc),
with_charge AS (
    SELECT u.item_code AS it_code, u.item_description AS it_desc, u.it_qty_used, c.proc_code AS charge_proc
    FROM uses u FULL OUTER JOIN charges c ON c.adprc_no = u.adprc_no),
placed AS (
    SELECT p.proc_code, p.proc_name, w.it_code, w.it_desc, w.it_qty_used
    FROM with_charge w FULL OUTER JOIN proc_catalog p ON p.proc_code = w.charge_proc)
SELECT proc_code, proc_name, coalesce(it_code, '---') AS item_code,
       coalesce(it_desc, '---') AS item_description,
       coalesce(CAST(max(it_qty_used) AS VARCHAR), '---') AS max_quan_item
FROM placed
GROUP BY proc_code, proc_name, it_code, it_desc
ORDER BY proc_name NULLS LAST, it_code NULLS LAST
