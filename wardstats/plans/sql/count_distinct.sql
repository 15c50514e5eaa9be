-- Exact number of distinct patients per doctor.
SELECT doctor_id, count(DISTINCT patient_id) AS patients FROM admission WHERE doctor_id IS NOT NULL GROUP BY doctor_id
