-- Closed stays longer in whole days than the mean of whole days over all closed stays.
WITH stays AS (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL),
secs AS (SELECT *, date_diff('second', adm_date_time, adm_discharge) AS seconds FROM stays),
days AS (SELECT *, CAST(floor(seconds / 86400.0) AS BIGINT) AS whole_days FROM secs),
tenths AS (SELECT *, CAST(floor((seconds - whole_days * 86400 + 180) / 360.0) AS BIGINT) AS t FROM days)
SELECT s.adm_no, s.patient_id, p.patient_fname, p.patient_lname,
       CAST(whole_days AS VARCHAR) || ' days ' || CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR)
         || ' hour(s)' AS length_of_stay
FROM tenths s JOIN patient p ON p.patient_id = s.patient_id
WHERE s.whole_days * (SELECT count(*) FROM days) > (SELECT sum(whole_days) FROM days)
ORDER BY s.adm_no
