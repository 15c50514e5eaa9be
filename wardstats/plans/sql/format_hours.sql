-- Closed stays' hours beyond whole days, one decimal, halves up.
WITH s AS (SELECT adm_no, date_diff('second', adm_date_time, adm_discharge) AS sec
           FROM (SELECT DISTINCT * FROM admission WHERE adm_discharge IS NOT NULL)),
t AS (SELECT adm_no, CAST(floor((sec - floor(sec / 86400.0) * 86400 + 180) / 360.0) AS BIGINT) AS t FROM s)
SELECT adm_no, CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) AS hours FROM t
