-- Stays starting at most 30 days after the same patient's previous stay was discharged.
WITH s AS (SELECT DISTINCT * FROM admission WHERE patient_id IS NOT NULL),
p AS (SELECT adm_no, patient_id, adm_date_time,
             lag(adm_no) OVER w AS prev_adm_no, lag(adm_discharge) OVER w AS prev_discharge
      FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY adm_date_time, adm_no))
SELECT adm_no, patient_id, prev_adm_no, date_diff('second', prev_discharge, adm_date_time) / 3600.0 AS gap_hours
FROM p
WHERE prev_discharge IS NOT NULL AND adm_date_time >= prev_discharge
  AND date_diff('second', prev_discharge, adm_date_time) <= 2592000
