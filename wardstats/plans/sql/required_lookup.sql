-- Each distinct charge with the standard cost of the one price-list entry holding its code.
WITH c AS (SELECT DISTINCT * FROM adm_prc),
g AS (SELECT proc_code, count(*) AS m, max(proc_std_cost) AS std FROM proc_catalog GROUP BY proc_code)
SELECT c.adprc_no, c.adprc_date_time, c.adprc_pat_cost, c.adprc_items_cost, c.adm_no, c.proc_code,
       CASE WHEN g.m = 1 THEN g.std END AS proc_std_cost, coalesce(g.m, 0) AS matches,
       CASE WHEN coalesce(g.m, 0) = 0 THEN 'lookup_missing' WHEN g.m > 1 THEN 'lookup_ambiguous' END AS lookup_reason
FROM c LEFT JOIN g ON g.proc_code = c.proc_code
