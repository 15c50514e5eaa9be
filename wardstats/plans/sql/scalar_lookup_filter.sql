-- Doctor-speciality rows of the speciality described 'Orthopedic surgery'.
SELECT * FROM doctor_speciality
WHERE spec_code = (SELECT spec_code FROM speciality WHERE spec_description = 'Orthopedic surgery')
