-- Patients' full names, a missing part counting as empty text.
SELECT patient_id, nullif(concat_ws('', patient_fname, ' ', patient_lname), '') AS full_name FROM patient
