-- Charge times printed to the minute.
SELECT adprc_no, adm_no, strftime(adprc_date_time, '%Y-%m-%d %H:%M') AS proc_date_time FROM (SELECT DISTINCT * FROM adm_prc)
