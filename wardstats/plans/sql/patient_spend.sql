-- Stays, closed stays and recomputed bills per patient.
WITH c AS (SELECT DISTINCT * FROM adm_prc),
s AS (SELECT adm_no, sum(adprc_pat_cost + adprc_items_cost) AS charged FROM c GROUP BY adm_no),
a AS (SELECT DISTINCT * FROM admission WHERE patient_id IS NOT NULL)
SELECT a.patient_id, count(*) AS stays, count(a.adm_discharge) AS closed_stays,
       CAST(sum(50.00 + coalesce(s.charged, 0)) AS DECIMAL(20, 2)) AS billed
FROM a LEFT JOIN s ON s.adm_no = a.adm_no GROUP BY a.patient_id
