-- Distinct charges naming a stay or a procedure that does not exist.
WITH c AS (SELECT DISTINCT * FROM adm_prc)
SELECT adprc_no, 'adm_no' AS column_name, adm_no AS value FROM c
WHERE adm_no IS NOT NULL AND adm_no NOT IN (SELECT adm_no FROM admission WHERE adm_no IS NOT NULL)
UNION ALL
SELECT adprc_no, 'proc_code', proc_code FROM c
WHERE proc_code IS NOT NULL AND proc_code NOT IN (SELECT proc_code FROM proc_catalog WHERE proc_code IS NOT NULL)
