-- Price-band-checked charges, each marked accepted or not, with the reason for a refusal.
WITH c AS (SELECT DISTINCT * FROM adm_prc),
g AS (SELECT proc_code, count(*) AS m, max(proc_std_cost) AS std FROM proc_catalog GROUP BY proc_code),
r AS (SELECT c.*, CASE WHEN g.m IS NULL THEN 'lookup_missing' WHEN g.m > 1 THEN 'lookup_ambiguous'
                       WHEN c.adprc_pat_cost > g.std * 1.2 THEN 'above_band'
                       WHEN c.adprc_pat_cost < g.std * 0.8 THEN 'below_band' END AS error_reason
      FROM c LEFT JOIN g ON g.proc_code = c.proc_code)
SELECT adprc_no, adprc_date_time, adprc_pat_cost, adprc_items_cost, adm_no, proc_code,
       error_reason IS NULL AS accepted, error_reason
FROM r
