-- Charges holding the 9th highest distinct total of patient plus item cost.
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
totals AS (SELECT *, CAST(adprc_pat_cost + adprc_items_cost AS DECIMAL(8, 2)) AS total FROM charges),
target AS (SELECT DISTINCT total FROM totals WHERE total IS NOT NULL ORDER BY total DESC LIMIT 1 OFFSET 8)
SELECT t.adprc_no, t.proc_code, t.adm_no, a.patient_id,
       strftime(t.adprc_date_time, '%Y-%m-%d %H:%M') AS proc_date_time, t.total AS total_cost
FROM totals t
JOIN target g ON g.total = t.total
JOIN (SELECT DISTINCT * FROM admission) a ON a.adm_no = t.adm_no
JOIN patient p ON p.patient_id = a.patient_id
ORDER BY t.adprc_no
