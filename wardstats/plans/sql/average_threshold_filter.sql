-- Closed stays longer in whole days than the mean over all closed stays.
WITH s AS (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL),
d AS (SELECT *, CAST(floor(date_diff('second', adm_date_time, adm_discharge) / 86400.0) AS BIGINT) AS whole_days FROM s)
SELECT * FROM d WHERE whole_days * (SELECT count(*) FROM d) > (SELECT sum(whole_days) FROM d)
