-- Stays not yet discharged, with their charges so far.
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, count(*) AS charges, sum(adprc_pat_cost + adprc_items_cost) AS charged
             FROM charges GROUP BY adm_no)
SELECT a.adm_no, a.adm_date_time, a.patient_id, a.doctor_id, coalesce(s.charges, 0) AS charges,
       CAST(coalesce(s.charged, 0) AS DECIMAL(14, 2)) AS charged
FROM (SELECT DISTINCT * FROM admission) a LEFT JOIN per_stay s ON s.adm_no = a.adm_no
WHERE a.adm_discharge IS NULL
