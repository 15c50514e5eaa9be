-- Stays discharged before the start of their latest procedure.
WITH latest AS (SELECT adm_no, max(adprc_date_time) AS latest_procedure FROM adm_prc GROUP BY adm_no)
SELECT a.adm_no, a.adm_date_time, a.adm_discharge, l.latest_procedure,
       CAST(CASE WHEN a.adm_discharge < l.latest_procedure THEN -20001 END AS INTEGER) AS error_code,
       CASE WHEN a.adm_discharge < l.latest_procedure THEN 'before_last_procedure' END AS error_reason
FROM (SELECT DISTINCT * FROM admission) a LEFT JOIN latest l ON l.adm_no = a.adm_no
