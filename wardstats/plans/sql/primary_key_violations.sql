-- Primary-key values that are null or held by two or more distinct rows, per table.
SELECT 'admission' AS table_name, CASE WHEN NOT (adm_no IS NULL) THEN CAST(adm_no AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM admission) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'adm_prc' AS table_name, CASE WHEN NOT (adprc_no IS NULL) THEN CAST(adprc_no AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM adm_prc) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'proc_catalog' AS table_name, CASE WHEN NOT (proc_code IS NULL) THEN CAST(proc_code AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM proc_catalog) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'patient' AS table_name, CASE WHEN NOT (patient_id IS NULL) THEN CAST(patient_id AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM patient) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'doctor' AS table_name, CASE WHEN NOT (doctor_id IS NULL) THEN CAST(doctor_id AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM doctor) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'speciality' AS table_name, CASE WHEN NOT (spec_code IS NULL) THEN CAST(spec_code AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM speciality) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'doctor_speciality' AS table_name, CASE WHEN NOT (doctor_id IS NULL OR spec_code IS NULL) THEN CAST(doctor_id AS VARCHAR) || '|' || CAST(spec_code AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM doctor_speciality) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'item' AS table_name, CASE WHEN NOT (item_code IS NULL) THEN CAST(item_code AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM item) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'costcentre' AS table_name, CASE WHEN NOT (cc_code IS NULL) THEN CAST(cc_code AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM costcentre) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'item_treatment' AS table_name, CASE WHEN NOT (adprc_no IS NULL OR item_code IS NULL) THEN CAST(adprc_no AS VARCHAR) || '|' || CAST(item_code AS VARCHAR) END AS key_value, count(*) AS copies
FROM (SELECT DISTINCT * FROM item_treatment) GROUP BY 2 HAVING key_value IS NULL OR count(*) > 1
