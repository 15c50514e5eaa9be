-- Stays and doctors per speciality held by the stay's doctor.
WITH s AS (SELECT DISTINCT * FROM admission WHERE doctor_id IS NOT NULL),
ds AS (SELECT DISTINCT doctor_id, spec_code FROM doctor_speciality)
SELECT sp.spec_code, sp.spec_description, count(*) AS admissions, count(DISTINCT s.doctor_id) AS doctors
FROM s JOIN ds ON ds.doctor_id = s.doctor_id JOIN speciality sp ON sp.spec_code = ds.spec_code
GROUP BY sp.spec_code, sp.spec_description
