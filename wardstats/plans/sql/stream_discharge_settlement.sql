-- Each distinct discharge event naming a stored stay, validated, with the bill for accepted ones.
WITH stays AS (SELECT DISTINCT * FROM admission),
charges AS (SELECT DISTINCT * FROM adm_prc),
per_stay AS (SELECT adm_no, max(adprc_date_time) AS latest, sum(adprc_pat_cost + adprc_items_cost) AS charged
             FROM charges GROUP BY adm_no),
e AS (SELECT DISTINCT * FROM discharge_feed),
j AS (SELECT e.feed_seq, e.adm_no, e.adm_discharge,
             CASE WHEN e.adm_discharge < s.adm_date_time THEN 'before_admission'
                  WHEN e.adm_discharge < p.latest THEN 'before_last_procedure' END AS reason,
             50.00 + coalesce(p.charged, 0) AS total
      FROM e JOIN stays s ON s.adm_no = e.adm_no LEFT JOIN per_stay p ON p.adm_no = e.adm_no)
SELECT feed_seq, adm_no, adm_discharge,
       CAST(CASE WHEN reason IS NULL THEN total END AS DECIMAL(8, 2)) AS adm_total_cost,
       CAST(CASE reason WHEN 'before_admission' THEN -20000 WHEN 'before_last_procedure' THEN -20001 END AS INTEGER)
         AS error_code,
       reason AS error_reason
FROM j
