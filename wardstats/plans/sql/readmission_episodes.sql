-- Stays chained into episodes of readmissions within 30 days of the previous discharge.
WITH s AS (SELECT DISTINCT * FROM admission WHERE patient_id IS NOT NULL),
p AS (SELECT adm_no, patient_id, adm_date_time,
             lag(adm_discharge) OVER w AS prev_discharge,
             row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY adm_date_time, adm_no)),
f AS (SELECT *, CASE WHEN prev_discharge IS NOT NULL AND adm_date_time >= prev_discharge
                      AND date_diff('second', prev_discharge, adm_date_time) <= 2592000 THEN 0 ELSE 1 END AS starts
      FROM p),
e AS (SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY rn) AS episode FROM f)
SELECT adm_no, patient_id,
       first_value(adm_no) OVER (PARTITION BY patient_id, episode ORDER BY rn) AS episode_id,
       CAST(row_number() OVER (PARTITION BY patient_id, episode ORDER BY rn) AS INTEGER) AS episode_seq
FROM e
