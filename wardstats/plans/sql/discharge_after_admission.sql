-- Stays discharged before they were admitted.
SELECT adm_no, adm_date_time, adm_discharge, adm_total_cost, patient_id, doctor_id,
       CAST(CASE WHEN adm_discharge < adm_date_time THEN -20000 END AS INTEGER) AS error_code,
       CASE WHEN adm_discharge < adm_date_time THEN 'before_admission' END AS error_reason
FROM (SELECT DISTINCT * FROM admission)
