-- Patients with more than two distinct stays, most stays first, then by date of birth.
WITH stays AS (SELECT DISTINCT * FROM admission),
counts AS (
    SELECT patient_id, count(*) AS patient_adm_no FROM stays
    WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 2)
SELECT p.patient_id, p.patient_lname, p.patient_fname, p.patient_dob, c.patient_adm_no
FROM counts c JOIN patient p ON p.patient_id = c.patient_id
ORDER BY c.patient_adm_no DESC, p.patient_dob NULLS LAST, p.patient_id
