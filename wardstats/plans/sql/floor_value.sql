-- Closed stays' whole days.
SELECT adm_no, CAST(floor(date_diff('second', adm_date_time, adm_discharge) / 86400.0) AS BIGINT) AS whole_days
FROM (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL)
