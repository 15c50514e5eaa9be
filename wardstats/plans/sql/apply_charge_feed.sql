-- Stored charges plus accepted inserts, then the last accepted correction per charge; an update of an
-- inserted charge counts only when it arrives after the insert.
WITH stored AS (SELECT DISTINCT * FROM adm_prc),
f AS (SELECT DISTINCT * FROM charge_feed),
v AS (SELECT *, upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS verb,
             regexp_extract(trim(adprc_date_time),
                 '^(\d{2})/([A-Za-z]{3})/(\d{4}) +(\d{2}):(\d{2}):(\d{2}) +([AaPp][Mm])$',
                 ['d', 'mon', 'y', 'h', 'mi', 's', 'ap']) AS x
      FROM f),
p AS (SELECT *, CASE WHEN x.d <> '' AND TRY_CAST(x.h AS INTEGER) BETWEEN 1 AND 12 THEN
                  try_strptime(x.d || '/' || upper(x.mon) || '/' || x.y || ' ' || x.h || ':' || x.mi || ':'
                               || x.s || ' ' || upper(x.ap), '%d/%b/%Y %I:%M:%S %p') END AS charge_time,
             round(adprc_pat_cost, 2) AS pat, round(adprc_items_cost, 2) AS items
      FROM v),
cat AS (SELECT proc_code, count(*) AS m, max(proc_std_cost) AS std FROM proc_catalog GROUP BY proc_code),
ins AS (SELECT * FROM p WHERE verb = 'INSERT'),
ins_j AS (
    SELECT i.*, cat.m, cat.std,
           EXISTS (SELECT 1 FROM stored s WHERE s.adprc_no = i.adprc_no) AS no_stored,
           EXISTS (SELECT 1 FROM stored s WHERE s.adprc_date_time = i.charge_time AND s.adm_no = i.adm_no) AS slot_stored,
           (SELECT count(*) FROM ins i2 WHERE i2.adprc_no = i.adprc_no) AS no_feed,
           (SELECT count(*) FROM ins i2 WHERE i2.charge_time = i.charge_time AND i2.adm_no = i.adm_no) AS slot_feed,
           EXISTS (SELECT 1 FROM admission a WHERE a.adm_no = i.adm_no) AS stay
    FROM ins i LEFT JOIN cat ON cat.proc_code = i.proc_code),
ins_r AS (
    SELECT *, CASE
        WHEN adprc_date_time IS NOT NULL AND charge_time IS NULL THEN 'bad_timestamp'
        WHEN abs(pat) >= 100000 OR abs(items) >= 10000 THEN 'overflow'
        WHEN proc_code IS NULL OR m IS NULL OR m <> 1 THEN 'lookup_missing'
        WHEN pat > std * 1.2 THEN 'above_band'
        WHEN pat < std * 0.8 THEN 'below_band'
        WHEN adprc_no IS NULL OR charge_time IS NULL OR pat IS NULL OR items IS NULL OR adm_no IS NULL
             OR proc_code IS NULL THEN 'missing_value'
        WHEN no_stored OR slot_stored OR no_feed > 1 OR slot_feed > 1 THEN 'duplicate_key'
        WHEN NOT stay THEN 'missing_admission' END AS reason
    FROM ins_j),
new_rows AS (
    SELECT adprc_no, charge_time AS adprc_date_time, CAST(pat AS DECIMAL(7, 2)) AS adprc_pat_cost,
           CAST(items AS DECIMAL(6, 2)) AS adprc_items_cost, adm_no, proc_code, received_at, feed_seq
    FROM ins_r WHERE reason IS NULL),
upd AS (SELECT * FROM p WHERE verb = 'UPDATE'),
targets AS (SELECT DISTINCT adprc_no, proc_code, CAST(NULL AS TIMESTAMP) AS r, CAST(NULL AS BIGINT) AS s FROM stored
            UNION ALL SELECT adprc_no, proc_code, received_at, feed_seq FROM new_rows),
pairs AS (
    SELECT u.feed_seq, u.received_at, u.adprc_no, u.pat, t.adprc_no IS NOT NULL AS hit, cat.m, cat.std
    FROM upd u LEFT JOIN targets t ON t.adprc_no = u.adprc_no
         AND (t.r IS NULL OR u.received_at > t.r OR (u.received_at = t.r AND u.feed_seq > t.s))
    LEFT JOIN cat ON cat.proc_code = t.proc_code),
ranked AS (
    SELECT *, CASE WHEN NOT hit AND adprc_no IS NOT NULL THEN NULL
                   WHEN abs(pat) >= 100000 THEN 3
                   WHEN hit AND (m IS NULL OR m <> 1) THEN 4
                   WHEN hit AND pat > std * 1.2 THEN 5
                   WHEN hit AND pat < std * 0.8 THEN 6
                   WHEN adprc_no IS NULL OR pat IS NULL THEN 7 END AS rk
    FROM pairs),
upd_r AS (SELECT feed_seq, any_value(received_at) AS received_at, any_value(adprc_no) AS adprc_no,
                 any_value(pat) AS pat, bool_or(hit) AS hit, min(rk) AS rk
          FROM ranked GROUP BY feed_seq),
last AS (SELECT adprc_no, arg_max(pat, (received_at, feed_seq)) AS new_cost
         FROM upd_r WHERE rk IS NULL AND hit GROUP BY adprc_no),
merged AS (SELECT * FROM stored UNION ALL
           SELECT adprc_no, adprc_date_time, adprc_pat_cost, adprc_items_cost, adm_no, proc_code FROM new_rows)
SELECT m.adprc_no, m.adprc_date_time, CAST(coalesce(l.new_cost, m.adprc_pat_cost) AS DECIMAL(7, 2)) AS adprc_pat_cost,
       m.adprc_items_cost, m.adm_no, m.proc_code
FROM merged m LEFT JOIN last l ON l.adprc_no = m.adprc_no
