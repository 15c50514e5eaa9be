-- Every discharged stay's length: seconds, whole days and 'N days H.H hour(s)'.
WITH stays AS (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL),
secs AS (SELECT adm_no, date_diff('second', adm_date_time, adm_discharge) AS seconds FROM stays),
days AS (SELECT adm_no, seconds, CAST(floor(seconds / 86400.0) AS BIGINT) AS whole_days FROM secs),
tenths AS (SELECT *, CAST(floor((seconds - whole_days * 86400 + 180) / 360.0) AS BIGINT) AS t FROM days)
SELECT adm_no, seconds, whole_days,
       CAST(whole_days AS VARCHAR) || ' days ' || CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR)
         || ' hour(s)' AS length_of_stay
FROM tenths
