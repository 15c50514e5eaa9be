-- Pairs of one patient's procedures that share time, the earlier first.
WITH p AS (SELECT patient_id, c.*, adprc_date_time + to_minutes(proc_time) AS done,
                  row_number() OVER (ORDER BY adprc_date_time, adprc_no, c.adm_no, proc_code, adprc_pat_cost, adprc_items_cost) AS n
           FROM (SELECT DISTINCT * FROM adm_prc) c JOIN proc_catalog USING (proc_code)
           JOIN (SELECT DISTINCT adm_no, patient_id FROM admission WHERE patient_id IS NOT NULL) USING (adm_no))
SELECT a.patient_id, a.adprc_no, a.adprc_date_time, b.adprc_no, b.adprc_date_time,
       CAST(floor(epoch(least(a.done, b.done) - b.adprc_date_time) / 60) AS BIGINT)
FROM p a JOIN p b ON a.patient_id = b.patient_id AND a.n < b.n
WHERE least(a.done, b.done) > b.adprc_date_time
