-- Per stored table: rows read, distinct rows meeting every declared constraint (written), and the rest.
WITH d_speciality AS (SELECT DISTINCT spec_code, nullif(spec_description, '') AS spec_description FROM speciality),
c_speciality AS (SELECT *, ((spec_code IS NULL) OR count(*) OVER (PARTITION BY spec_code) > 1) AS bad FROM d_speciality),
w_speciality AS (SELECT * FROM c_speciality WHERE NOT bad),
d_costcentre AS (SELECT DISTINCT nullif(cc_code, '') AS cc_code, nullif(cc_title, '') AS cc_title FROM costcentre),
c_costcentre AS (SELECT *, ((cc_code IS NULL) OR count(*) OVER (PARTITION BY cc_code) > 1) AS bad FROM d_costcentre),
w_costcentre AS (SELECT * FROM c_costcentre WHERE NOT bad),
d_proc_catalog AS (SELECT DISTINCT proc_code, nullif(proc_name, '') AS proc_name, nullif(proc_description, '') AS proc_description, proc_time, proc_std_cost FROM proc_catalog),
c_proc_catalog AS (SELECT *, ((proc_code IS NULL) OR count(*) OVER (PARTITION BY proc_code) > 1 OR proc_code IS NULL OR proc_name IS NULL OR proc_description IS NULL OR proc_time IS NULL OR proc_std_cost IS NULL OR (proc_name IS NOT NULL AND count(*) OVER (PARTITION BY proc_name) > 1) OR coalesce(length(proc_name) > 100, FALSE) OR coalesce(length(proc_description) > 300, FALSE) OR coalesce(proc_time > 999, FALSE)) AS bad FROM d_proc_catalog),
w_proc_catalog AS (SELECT * FROM c_proc_catalog WHERE NOT bad),
d_patient AS (SELECT DISTINCT patient_id, nullif(patient_fname, '') AS patient_fname, nullif(patient_lname, '') AS patient_lname, patient_dob FROM patient),
c_patient AS (SELECT *, ((patient_id IS NULL) OR count(*) OVER (PARTITION BY patient_id) > 1) AS bad FROM d_patient),
w_patient AS (SELECT * FROM c_patient WHERE NOT bad),
d_doctor AS (SELECT DISTINCT doctor_id, nullif(doctor_title, '') AS doctor_title, nullif(doctor_fname, '') AS doctor_fname, nullif(doctor_lname, '') AS doctor_lname, nullif(doctor_phone, '') AS doctor_phone FROM doctor),
c_doctor AS (SELECT *, ((doctor_id IS NULL) OR count(*) OVER (PARTITION BY doctor_id) > 1) AS bad FROM d_doctor),
w_doctor AS (SELECT * FROM c_doctor WHERE NOT bad),
d_doctor_speciality AS (SELECT DISTINCT doctor_id, spec_code FROM doctor_speciality),
c_doctor_speciality AS (SELECT *, ((doctor_id IS NULL OR spec_code IS NULL) OR count(*) OVER (PARTITION BY doctor_id, spec_code) > 1) AS bad FROM d_doctor_speciality),
w_doctor_speciality AS (SELECT * FROM c_doctor_speciality WHERE NOT bad),
d_item AS (SELECT DISTINCT nullif(item_code, '') AS item_code, nullif(item_description, '') AS item_description, item_stock, nullif(cc_code, '') AS cc_code FROM item),
c_item AS (SELECT *, ((item_code IS NULL) OR count(*) OVER (PARTITION BY item_code) > 1) AS bad FROM d_item),
w_item AS (SELECT * FROM c_item WHERE NOT bad),
d_admission AS (SELECT DISTINCT adm_no, adm_date_time, adm_discharge, adm_total_cost, patient_id, doctor_id FROM admission),
c_admission AS (SELECT *, ((adm_no IS NULL) OR count(*) OVER (PARTITION BY adm_no) > 1 OR adm_no IS NULL OR adm_date_time IS NULL) AS bad FROM d_admission),
w_admission AS (SELECT * FROM c_admission WHERE NOT bad),
d_adm_prc AS (SELECT DISTINCT adprc_no, adprc_date_time, adprc_pat_cost, adprc_items_cost, adm_no, proc_code FROM adm_prc),
c_adm_prc AS (SELECT *, ((adprc_no IS NULL) OR count(*) OVER (PARTITION BY adprc_no) > 1 OR adprc_no IS NULL OR adprc_date_time IS NULL OR adprc_pat_cost IS NULL OR adprc_items_cost IS NULL OR adm_no IS NULL OR proc_code IS NULL OR (adprc_date_time IS NOT NULL AND adm_no IS NOT NULL AND count(*) OVER (PARTITION BY adprc_date_time, adm_no) > 1) OR (adm_no IS NOT NULL AND adm_no NOT IN (SELECT adm_no FROM w_admission WHERE adm_no IS NOT NULL)) OR (proc_code IS NOT NULL AND proc_code NOT IN (SELECT proc_code FROM w_proc_catalog WHERE proc_code IS NOT NULL))) AS bad FROM d_adm_prc),
w_adm_prc AS (SELECT * FROM c_adm_prc WHERE NOT bad),
d_item_treatment AS (SELECT DISTINCT adprc_no, nullif(item_code, '') AS item_code, it_qty_used FROM item_treatment),
c_item_treatment AS (SELECT *, ((adprc_no IS NULL OR item_code IS NULL) OR count(*) OVER (PARTITION BY adprc_no, item_code) > 1) AS bad FROM d_item_treatment),
w_item_treatment AS (SELECT * FROM c_item_treatment WHERE NOT bad)
SELECT 'speciality' AS table_name, (SELECT count(*) FROM speciality) AS rows_in, (SELECT count(*) FROM c_speciality WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_speciality WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'costcentre' AS table_name, (SELECT count(*) FROM costcentre) AS rows_in, (SELECT count(*) FROM c_costcentre WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_costcentre WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'proc_catalog' AS table_name, (SELECT count(*) FROM proc_catalog) AS rows_in, (SELECT count(*) FROM c_proc_catalog WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_proc_catalog WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'patient' AS table_name, (SELECT count(*) FROM patient) AS rows_in, (SELECT count(*) FROM c_patient WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_patient WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'doctor' AS table_name, (SELECT count(*) FROM doctor) AS rows_in, (SELECT count(*) FROM c_doctor WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_doctor WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'doctor_speciality' AS table_name, (SELECT count(*) FROM doctor_speciality) AS rows_in, (SELECT count(*) FROM c_doctor_speciality WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_doctor_speciality WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'item' AS table_name, (SELECT count(*) FROM item) AS rows_in, (SELECT count(*) FROM c_item WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_item WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'admission' AS table_name, (SELECT count(*) FROM admission) AS rows_in, (SELECT count(*) FROM c_admission WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_admission WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'adm_prc' AS table_name, (SELECT count(*) FROM adm_prc) AS rows_in, (SELECT count(*) FROM c_adm_prc WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_adm_prc WHERE bad) AS rows_quarantined
UNION ALL
SELECT 'item_treatment' AS table_name, (SELECT count(*) FROM item_treatment) AS rows_in, (SELECT count(*) FROM c_item_treatment WHERE NOT bad) AS rows_written, (SELECT count(*) FROM c_item_treatment WHERE bad) AS rows_quarantined
