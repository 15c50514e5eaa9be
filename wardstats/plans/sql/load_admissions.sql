-- Stored stays accepted by the discharge rule, with the bill set to 50.00 plus their charges.
WITH rows_ AS (SELECT DISTINCT * FROM admission),
holders AS (SELECT adm_no, count(*) AS n FROM rows_ GROUP BY adm_no),
charges AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, max(adprc_date_time) AS latest, sum(adprc_pat_cost + adprc_items_cost) AS charged
             FROM charges GROUP BY adm_no)
SELECT r.adm_no, r.adm_date_time, r.adm_discharge,
       CAST(50.00 + coalesce(p.charged, 0) AS DECIMAL(8, 2)) AS adm_total_cost, r.patient_id, r.doctor_id
FROM rows_ r JOIN holders h ON h.adm_no = r.adm_no LEFT JOIN per_stay p ON p.adm_no = r.adm_no
WHERE r.adm_no IS NOT NULL AND r.adm_date_time IS NOT NULL AND h.n = 1
  AND NOT coalesce(r.adm_discharge < r.adm_date_time, FALSE)
  AND NOT coalesce(r.adm_discharge < p.latest, FALSE)
  AND 50.00 + coalesce(p.charged, 0) <= 999999.99
