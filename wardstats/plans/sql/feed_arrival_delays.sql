-- Per arrival day: readable feed rows, rows over a day late, and the largest delay in minutes.
WITH f AS (SELECT DISTINCT * FROM charge_feed WHERE adprc_date_time IS NOT NULL),
m AS (SELECT *, regexp_extract(trim(adprc_date_time),
                  '^(\d{2})/([A-Za-z]{3})/(\d{4}) +(\d{2}):(\d{2}):(\d{2}) +([AaPp][Mm])$',
                  ['d', 'mon', 'y', 'h', 'mi', 's', 'ap']) AS x FROM f),
t AS (SELECT *, try_strptime(x.d || '/' || upper(x.mon) || '/' || x.y || ' ' || x.h || ':' || x.mi || ':' || x.s
                             || ' ' || upper(x.ap), '%d/%b/%Y %I:%M:%S %p') AS parsed FROM m WHERE x.d <> ''),
ok AS (SELECT *, date_diff('second', parsed, received_at) AS delay FROM t
       WHERE parsed IS NOT NULL AND TRY_CAST(x.h AS INTEGER) BETWEEN 1 AND 12)
SELECT CAST(received_at AS DATE) AS day, count(*) AS rows,
       CAST(sum(CASE WHEN delay > 86400 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(floor(max(delay) / 60.0) AS BIGINT) AS max_delay_minutes
FROM ok GROUP BY 1
