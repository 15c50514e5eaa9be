-- Stays whose discharge or bill the settlement would change, old and new side by side.
WITH stays AS (SELECT DISTINCT * FROM admission),
charges AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, max(adprc_date_time) AS latest, sum(adprc_pat_cost + adprc_items_cost) AS charged
             FROM charges GROUP BY adm_no),
events AS (SELECT DISTINCT * FROM discharge_feed),
judged AS (
    SELECT e.feed_seq, e.received_at, e.adm_no, e.adm_discharge,
           CAST(50.00 + coalesce(p.charged, 0) AS DECIMAL(14, 2)) AS total,
           (e.adm_discharge < s.adm_date_time) IS TRUE OR (e.adm_discharge < p.latest) IS TRUE
             OR 50.00 + coalesce(p.charged, 0) > 999999.99 AS rejected
    FROM events e JOIN stays s ON s.adm_no = e.adm_no LEFT JOIN per_stay p ON p.adm_no = e.adm_no),
last AS (
    SELECT adm_no, x.d AS discharge, x.t AS total FROM (
        SELECT adm_no, arg_max({'d': adm_discharge, 't': total}, (received_at, feed_seq)) AS x
        FROM judged WHERE NOT rejected GROUP BY adm_no))
SELECT s.adm_no, s.adm_discharge AS old_discharge, l.discharge AS new_discharge,
       s.adm_total_cost AS old_total, CAST(l.total AS DECIMAL(8, 2)) AS new_total
FROM stays s JOIN last l ON l.adm_no = s.adm_no
WHERE s.adm_discharge IS DISTINCT FROM l.discharge OR s.adm_total_cost IS DISTINCT FROM l.total
