-- Stays, distinct patients and open stays per doctor and admission month.
SELECT doctor_id, strftime(adm_date_time, '%Y-%m') AS month, count(*) AS admissions,
       count(DISTINCT patient_id) AS patients,
       CAST(sum(CASE WHEN adm_discharge IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS open_stays
FROM (SELECT DISTINCT * FROM admission) WHERE doctor_id IS NOT NULL GROUP BY 1, 2
