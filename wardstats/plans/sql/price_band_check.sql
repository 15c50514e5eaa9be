-- Stored charges checked against 0.8 and 1.2 times the standard cost, compared exactly.
WITH charges AS (SELECT DISTINCT * FROM adm_prc),
cat AS (SELECT proc_code, count(*) AS m, max(proc_std_cost) AS std FROM proc_catalog GROUP BY proc_code),
r AS (
    SELECT c.*, CASE WHEN cat.m = 1 THEN cat.std END AS proc_std_cost,
           CASE WHEN cat.m IS NULL THEN 'lookup_missing'
                WHEN cat.m > 1 THEN 'lookup_ambiguous'
                WHEN c.adprc_pat_cost > cat.std * 1.2 THEN 'above_band'
                WHEN c.adprc_pat_cost < cat.std * 0.8 THEN 'below_band' END AS error_reason
    FROM charges c LEFT JOIN cat ON cat.proc_code = c.proc_code)
SELECT adprc_no, adprc_date_time, adprc_pat_cost, adprc_items_cost, adm_no, proc_code, proc_std_cost,
       CAST(CASE WHEN error_reason IN ('above_band', 'below_band') THEN -20000 END AS INTEGER) AS error_code,
       error_reason
FROM r
