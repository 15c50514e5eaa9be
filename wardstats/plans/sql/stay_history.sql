-- Every version of each stay: the stored values, then each accepted discharge event that changes them.
WITH stays AS (SELECT DISTINCT * FROM admission),
per_stay AS (SELECT adm_no, max(adprc_date_time) AS latest, sum(adprc_pat_cost + adprc_items_cost) AS charged
             FROM (SELECT DISTINCT * FROM adm_prc) GROUP BY adm_no),
judged AS (SELECT e.*, s.adm_date_time, p.latest, 50.00 + coalesce(p.charged, 0) AS total
           FROM (SELECT DISTINCT * FROM discharge_feed) e JOIN stays s USING (adm_no) LEFT JOIN per_stay p USING (adm_no)),
steps AS (SELECT adm_no, received_at AS since, feed_seq, adm_discharge, CAST(total AS DECIMAL(8, 2)) AS bill
          FROM judged WHERE NOT coalesce(adm_discharge < adm_date_time, false) AND NOT coalesce(adm_discharge < latest, false)
                        AND total <= 999999.99
          UNION ALL SELECT adm_no, NULL, NULL, adm_discharge, adm_total_cost FROM stays),
compared AS (SELECT *, lag({adm_discharge: adm_discharge, bill: bill}) OVER w AS before, row_number() OVER w AS step
             FROM steps WINDOW w AS (PARTITION BY adm_no ORDER BY since NULLS FIRST, feed_seq NULLS FIRST)),
kept AS (SELECT * FROM compared WHERE step = 1 OR before.adm_discharge IS DISTINCT FROM adm_discharge OR before.bill IS DISTINCT FROM bill)
SELECT adm_no, CAST(row_number() OVER w AS INTEGER), since, lead(since) OVER w, feed_seq, adm_discharge, bill
FROM kept WINDOW w AS (PARTITION BY adm_no ORDER BY step)
