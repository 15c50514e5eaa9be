-- Every distinct charge with its time to the minute and its total.
SELECT adprc_no, adm_no, proc_code, strftime(adprc_date_time, '%Y-%m-%d %H:%M') AS proc_date_time,
       CAST(adprc_pat_cost + adprc_items_cost AS DECIMAL(8, 2)) AS total_cost
FROM (SELECT DISTINCT * FROM adm_prc)
