-- Stays per patient.
SELECT patient_id, count(adm_no) AS stays FROM (SELECT DISTINCT * FROM admission WHERE patient_id IS NOT NULL)
GROUP BY patient_id
