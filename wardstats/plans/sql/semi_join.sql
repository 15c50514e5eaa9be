-- Doctors holding at least one speciality.
SELECT * FROM doctor WHERE doctor_id IN (SELECT doctor_id FROM doctor_speciality)
