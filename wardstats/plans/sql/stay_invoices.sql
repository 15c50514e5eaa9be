-- The admin fee and every charge of each discharged stay, numbered, with the balance so far.
WITH s AS (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL),
line AS (
    SELECT adm_no, 0 AS kind, patient_id, NULL AS adprc_no, NULL AS adprc_date_time, 'Admin fee' AS description,
           NULL AS pat, NULL AS items, 50.00 AS amount, NULL AS proc_code
    FROM s
    UNION ALL
    SELECT adm_no, 1, patient_id, adprc_no, adprc_date_time, proc_name, adprc_pat_cost, adprc_items_cost,
           adprc_pat_cost + adprc_items_cost, proc_code
    FROM (SELECT DISTINCT * FROM adm_prc) JOIN s USING (adm_no) LEFT JOIN proc_catalog USING (proc_code))
SELECT adm_no, row_number() OVER w AS line_no, patient_id, adprc_no, adprc_date_time, description, pat, items, amount,
       sum(amount) OVER w AS balance
FROM line
WINDOW w AS (PARTITION BY adm_no ORDER BY kind, adprc_date_time NULLS LAST, adprc_no NULLS LAST, proc_code NULLS LAST,
             pat NULLS LAST, items NULLS LAST ROWS UNBOUNDED PRECEDING)
ORDER BY adm_no, line_no
