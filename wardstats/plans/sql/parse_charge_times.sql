-- Feed time text parsed as dd/MON/yyyy hh:mm:ss AM|PM (month any case, runs of blanks), else null.
WITH f AS (SELECT DISTINCT * FROM charge_feed WHERE adprc_date_time IS NOT NULL),
m AS (SELECT *, regexp_extract(trim(adprc_date_time),
                  '^(\d{2})/([A-Za-z]{3})/(\d{4}) +(\d{2}):(\d{2}):(\d{2}) +([AaPp][Mm])$',
                  ['d', 'mon', 'y', 'h', 'mi', 's', 'ap']) AS x FROM f),
t AS (SELECT *, CASE WHEN x.d <> '' AND TRY_CAST(x.h AS INTEGER) BETWEEN 1 AND 12 THEN
                  try_strptime(x.d || '/' || upper(x.mon) || '/' || x.y || ' ' || x.h || ':' || x.mi || ':'
                               || x.s || ' ' || upper(x.ap), '%d/%b/%Y %I:%M:%S %p') END AS parsed FROM m)
SELECT feed_seq, adprc_date_time AS text, parsed, parsed IS NOT NULL AS ok FROM t
