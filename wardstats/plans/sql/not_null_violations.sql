-- Required columns missing (null, or empty text) in distinct rows.
WITH a AS (SELECT DISTINCT * FROM admission), c AS (SELECT DISTINCT * FROM adm_prc),
p AS (SELECT DISTINCT * FROM proc_catalog)
SELECT 'admission' AS table_name, 'adm_no' AS column_name, NULL AS row_key FROM a WHERE adm_no IS NULL
UNION ALL SELECT 'admission', 'adm_date_time', CAST(adm_no AS VARCHAR) FROM a WHERE adm_date_time IS NULL
UNION ALL SELECT 'adm_prc', 'adprc_no', NULL FROM c WHERE adprc_no IS NULL
UNION ALL SELECT 'adm_prc', 'adprc_date_time', CAST(adprc_no AS VARCHAR) FROM c WHERE adprc_date_time IS NULL
UNION ALL SELECT 'adm_prc', 'adprc_pat_cost', CAST(adprc_no AS VARCHAR) FROM c WHERE adprc_pat_cost IS NULL
UNION ALL SELECT 'adm_prc', 'adprc_items_cost', CAST(adprc_no AS VARCHAR) FROM c WHERE adprc_items_cost IS NULL
UNION ALL SELECT 'adm_prc', 'adm_no', CAST(adprc_no AS VARCHAR) FROM c WHERE adm_no IS NULL
UNION ALL SELECT 'adm_prc', 'proc_code', CAST(adprc_no AS VARCHAR) FROM c WHERE proc_code IS NULL
UNION ALL SELECT 'proc_catalog', 'proc_code', NULL FROM p WHERE proc_code IS NULL
UNION ALL SELECT 'proc_catalog', 'proc_name', CAST(proc_code AS VARCHAR) FROM p
          WHERE proc_name IS NULL OR proc_name = ''
UNION ALL SELECT 'proc_catalog', 'proc_description', CAST(proc_code AS VARCHAR) FROM p
          WHERE proc_description IS NULL OR proc_description = ''
UNION ALL SELECT 'proc_catalog', 'proc_time', CAST(proc_code AS VARCHAR) FROM p WHERE proc_time IS NULL
UNION ALL SELECT 'proc_catalog', 'proc_std_cost', CAST(proc_code AS VARCHAR) FROM p WHERE proc_std_cost IS NULL
