-- Stays admitted from 2021-09-11 10:00 to 2021-09-14 18:00 (both minutes included), with full names.
SELECT a.patient_id,
       nullif(concat_ws('', p.patient_fname, ' ', p.patient_lname), '') AS "Patient Name",
       a.adm_date_time,
       nullif(concat_ws('', d.doctor_fname, ' ', d.doctor_lname), '') AS "Doctor Name"
FROM (SELECT DISTINCT * FROM admission) a
JOIN patient p ON p.patient_id = a.patient_id
JOIN doctor d ON d.doctor_id = a.doctor_id
WHERE a.adm_date_time >= TIMESTAMP '2021-09-11 10:00:00' AND a.adm_date_time < TIMESTAMP '2021-09-14 18:01:00'
ORDER BY a.adm_date_time
