-- Patients' first names without leading blanks.
SELECT patient_id, ltrim(patient_fname, ' ') AS patient_fname FROM patient
