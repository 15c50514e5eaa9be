-- Distinct rows breaking each key, required-column, natural-key and link rule, per table.
SELECT 'speciality' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(spec_code IS NULL) AS has_null FROM (SELECT DISTINCT * FROM speciality) GROUP BY spec_code)
WHERE has_null OR n > 1
UNION ALL
SELECT 'costcentre' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(cc_code IS NULL) AS has_null FROM (SELECT DISTINCT * FROM costcentre) GROUP BY cc_code)
WHERE has_null OR n > 1
UNION ALL
SELECT 'proc_catalog' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(proc_code IS NULL) AS has_null FROM (SELECT DISTINCT * FROM proc_catalog) GROUP BY proc_code)
WHERE has_null OR n > 1
UNION ALL
SELECT 'patient' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(patient_id IS NULL) AS has_null FROM (SELECT DISTINCT * FROM patient) GROUP BY patient_id)
WHERE has_null OR n > 1
UNION ALL
SELECT 'doctor' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(doctor_id IS NULL) AS has_null FROM (SELECT DISTINCT * FROM doctor) GROUP BY doctor_id)
WHERE has_null OR n > 1
UNION ALL
SELECT 'doctor_speciality' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(doctor_id IS NULL OR spec_code IS NULL) AS has_null FROM (SELECT DISTINCT * FROM doctor_speciality) GROUP BY doctor_id, spec_code)
WHERE has_null OR n > 1
UNION ALL
SELECT 'item' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(item_code IS NULL) AS has_null FROM (SELECT DISTINCT * FROM item) GROUP BY item_code)
WHERE has_null OR n > 1
UNION ALL
SELECT 'admission' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(adm_no IS NULL) AS has_null FROM (SELECT DISTINCT * FROM admission) GROUP BY adm_no)
WHERE has_null OR n > 1
UNION ALL
SELECT 'adm_prc' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(adprc_no IS NULL) AS has_null FROM (SELECT DISTINCT * FROM adm_prc) GROUP BY adprc_no)
WHERE has_null OR n > 1
UNION ALL
SELECT 'item_treatment' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (
    SELECT count(*) AS n, bool_or(adprc_no IS NULL OR item_code IS NULL) AS has_null FROM (SELECT DISTINCT * FROM item_treatment) GROUP BY adprc_no, item_code)
WHERE has_null OR n > 1
UNION ALL
SELECT 'admission', 'not_null:adm_no', count(*) FROM (SELECT DISTINCT * FROM admission) WHERE adm_no IS NULL
UNION ALL
SELECT 'admission', 'not_null:adm_date_time', count(*) FROM (SELECT DISTINCT * FROM admission) WHERE adm_date_time IS NULL
UNION ALL
SELECT 'adm_prc', 'not_null:adprc_no', count(*) FROM (SELECT DISTINCT * FROM adm_prc) WHERE adprc_no IS NULL
UNION ALL
SELECT 'adm_prc', 'not_null:adprc_date_time', count(*) FROM (SELECT DISTINCT * FROM adm_prc) WHERE adprc_date_time IS NULL
UNION ALL
SELECT 'adm_prc', 'not_null:adprc_pat_cost', count(*) FROM (SELECT DISTINCT * FROM adm_prc) WHERE adprc_pat_cost IS NULL
UNION ALL
SELECT 'adm_prc', 'not_null:adprc_items_cost', count(*) FROM (SELECT DISTINCT * FROM adm_prc) WHERE adprc_items_cost IS NULL
UNION ALL
SELECT 'adm_prc', 'not_null:adm_no', count(*) FROM (SELECT DISTINCT * FROM adm_prc) WHERE adm_no IS NULL
UNION ALL
SELECT 'adm_prc', 'not_null:proc_code', count(*) FROM (SELECT DISTINCT * FROM adm_prc) WHERE proc_code IS NULL
UNION ALL
SELECT 'proc_catalog', 'not_null:proc_code', count(*) FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_code IS NULL
UNION ALL
SELECT 'proc_catalog', 'not_null:proc_name', count(*) FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_name IS NULL OR proc_name = ''
UNION ALL
SELECT 'proc_catalog', 'not_null:proc_description', count(*) FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_description IS NULL OR proc_description = ''
UNION ALL
SELECT 'proc_catalog', 'not_null:proc_time', count(*) FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_time IS NULL
UNION ALL
SELECT 'proc_catalog', 'not_null:proc_std_cost', count(*) FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_std_cost IS NULL
UNION ALL
SELECT 'proc_catalog', 'unique:proc_name', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM (SELECT DISTINCT * FROM proc_catalog) WHERE proc_name IS NOT NULL
    GROUP BY proc_name HAVING count(*) > 1)
UNION ALL
SELECT 'adm_prc', 'unique:adprc_date_time+adm_no', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM (SELECT DISTINCT * FROM adm_prc)
    WHERE adprc_date_time IS NOT NULL AND adm_no IS NOT NULL
    GROUP BY adprc_date_time, adm_no HAVING count(*) > 1)
UNION ALL
SELECT 'adm_prc', 'foreign_key:adm_prc.adm_no', count(*) FROM (SELECT DISTINCT * FROM adm_prc) c
WHERE c.adm_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admission p WHERE p.adm_no = c.adm_no)
UNION ALL
SELECT 'adm_prc', 'foreign_key:adm_prc.proc_code', count(*) FROM (SELECT DISTINCT * FROM adm_prc) c
WHERE c.proc_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM proc_catalog p WHERE p.proc_code = c.proc_code)
UNION ALL
SELECT 'admission', 'foreign_key:admission.patient_id', count(*) FROM (SELECT DISTINCT * FROM admission) c
WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id)
UNION ALL
SELECT 'admission', 'foreign_key:admission.doctor_id', count(*) FROM (SELECT DISTINCT * FROM admission) c
WHERE c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctor p WHERE p.doctor_id = c.doctor_id)
UNION ALL
SELECT 'doctor_speciality', 'foreign_key:doctor_speciality.doctor_id', count(*) FROM (SELECT DISTINCT * FROM doctor_speciality) c
WHERE c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctor p WHERE p.doctor_id = c.doctor_id)
UNION ALL
SELECT 'doctor_speciality', 'foreign_key:doctor_speciality.spec_code', count(*) FROM (SELECT DISTINCT * FROM doctor_speciality) c
WHERE c.spec_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM speciality p WHERE p.spec_code = c.spec_code)
UNION ALL
SELECT 'item', 'foreign_key:item.cc_code', count(*) FROM (SELECT DISTINCT * FROM item) c
WHERE c.cc_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM costcentre p WHERE p.cc_code = c.cc_code)
UNION ALL
SELECT 'item_treatment', 'foreign_key:item_treatment.adprc_no', count(*) FROM (SELECT DISTINCT * FROM item_treatment) c
WHERE c.adprc_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM adm_prc p WHERE p.adprc_no = c.adprc_no)
UNION ALL
SELECT 'item_treatment', 'foreign_key:item_treatment.item_code', count(*) FROM (SELECT DISTINCT * FROM item_treatment) c
WHERE c.item_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM item p WHERE p.item_code = c.item_code)
