-- Doctors by last then first name, nulls last.
SELECT * FROM doctor ORDER BY doctor_lname NULLS LAST, doctor_fname NULLS LAST, doctor_id
