-- Stays with their patient's and doctor's names.
SELECT a.adm_no, a.adm_date_time, a.patient_id, p.patient_fname, p.patient_lname, a.doctor_id, d.doctor_fname, d.doctor_lname
FROM (SELECT DISTINCT * FROM admission) a JOIN patient p ON p.patient_id = a.patient_id
JOIN doctor d ON d.doctor_id = a.doctor_id
