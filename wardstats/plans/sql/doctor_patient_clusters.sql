-- Doctors in groups connected by shared patients (recursive closure over doctor links).
WITH RECURSIVE pairs AS (
    SELECT DISTINCT doctor_id, patient_id FROM admission WHERE doctor_id IS NOT NULL AND patient_id IS NOT NULL),
links AS (SELECT DISTINCT a.doctor_id AS a, b.doctor_id AS b FROM pairs a JOIN pairs b USING (patient_id)),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
cluster AS (SELECT a AS doctor_id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT doctor_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM cluster
