-- Each distinct charge insert labelled by the price band (cost rounded half away from zero).
WITH f AS (SELECT DISTINCT * FROM charge_feed WHERE upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'INSERT'),
cat AS (SELECT proc_code, count(*) AS m, max(proc_std_cost) AS std FROM proc_catalog GROUP BY proc_code),
r AS (SELECT f.feed_seq, f.adprc_no, f.proc_code, CAST(round(f.adprc_pat_cost, 2) AS DECIMAL(13, 2)) AS cost,
             cat.m, cat.std FROM f LEFT JOIN cat ON cat.proc_code = f.proc_code),
l AS (SELECT *, CASE WHEN proc_code IS NULL OR m IS NULL OR m <> 1 THEN 'lookup_missing'
                     WHEN cost > std * 1.2 THEN 'above_band' WHEN cost < std * 0.8 THEN 'below_band' END AS reason
      FROM r)
SELECT feed_seq, adprc_no, proc_code, cost AS adprc_pat_cost,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict,
       CAST(CASE WHEN reason IN ('above_band', 'below_band') THEN -20000 END AS INTEGER) AS error_code,
       reason AS error_reason
FROM l
