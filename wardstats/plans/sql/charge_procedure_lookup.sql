-- Charges whose procedure code does not match exactly one price-list row.
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
m AS (
    SELECT c.*, (SELECT count(*) FROM proc_catalog p WHERE p.proc_code = c.proc_code) AS matches
    FROM charges c)
SELECT adprc_no, adprc_date_time, adprc_pat_cost, adprc_items_cost, adm_no, proc_code, matches,
       CASE WHEN matches = 0 THEN 'lookup_missing' ELSE 'lookup_ambiguous' END AS error_reason
FROM m WHERE matches <> 1
