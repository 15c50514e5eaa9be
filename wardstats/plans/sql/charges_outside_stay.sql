-- Charges dated before their stay's admission or after its discharge, with whole minutes outside.
WITH c AS (SELECT DISTINCT * FROM adm_prc), s AS (SELECT DISTINCT * FROM admission)
SELECT c.adprc_no, c.adm_no, c.proc_code, c.adprc_date_time, s.adm_date_time, s.adm_discharge,
       CASE WHEN c.adprc_date_time < s.adm_date_time THEN 'before_admission' ELSE 'after_discharge' END AS position,
       CAST(floor(CASE WHEN c.adprc_date_time < s.adm_date_time
                       THEN date_diff('second', c.adprc_date_time, s.adm_date_time)
                       ELSE date_diff('second', s.adm_discharge, c.adprc_date_time) END / 60.0) AS BIGINT)
         AS minutes_outside
FROM c JOIN s ON s.adm_no = c.adm_no
WHERE c.adprc_date_time < s.adm_date_time OR c.adprc_date_time > s.adm_discharge
