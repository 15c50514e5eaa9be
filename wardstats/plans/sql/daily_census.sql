-- Stays in hospital, admitted and discharged on each day from the first to the last admission day.
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM admission)
           WHERE adm_discharge IS NULL OR adm_discharge >= adm_date_time),
days AS (SELECT CAST(d AS DATE) AS day FROM range(
            (SELECT CAST(min(adm_date_time) AS DATE) FROM s),
            (SELECT CAST(max(adm_date_time) AS DATE) FROM s) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT day,
       (SELECT count(*) FROM s WHERE s.adm_date_time < day + INTERVAL 1 DAY
          AND (s.adm_discharge IS NULL OR s.adm_discharge >= day)) AS in_hospital,
       (SELECT count(*) FROM s WHERE CAST(s.adm_date_time AS DATE) = day) AS admitted,
       (SELECT count(*) FROM s WHERE CAST(s.adm_discharge AS DATE) = day) AS discharged
FROM days
