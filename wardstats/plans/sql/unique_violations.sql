-- Natural-key values shared by two or more distinct rows.
SELECT 'proc_catalog' AS table_name, proc_name AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_name IS NOT NULL
GROUP BY proc_name HAVING count(*) > 1
UNION ALL
SELECT 'adm_prc', strftime(adprc_date_time, '%Y-%m-%d %H:%M:%S') || '|' || CAST(adm_no AS VARCHAR), count(*)
FROM (SELECT DISTINCT * FROM adm_prc) WHERE adprc_date_time IS NOT NULL AND adm_no IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
