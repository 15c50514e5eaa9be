-- Patients with stays, most stays first, then by date of birth.
WITH c AS (SELECT patient_id, count(adm_no) AS stays FROM (SELECT DISTINCT * FROM admission WHERE patient_id IS NOT NULL)
           GROUP BY patient_id)
SELECT p.patient_id, p.patient_lname, p.patient_fname, p.patient_dob, c.stays
FROM c JOIN patient p ON p.patient_id = c.patient_id
ORDER BY c.stays DESC, p.patient_dob NULLS LAST, p.patient_id
