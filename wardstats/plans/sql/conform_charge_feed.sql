-- Feed values rounded (half away from zero) into the declared charge types, with overflow named.
WITH f AS (SELECT DISTINCT * FROM charge_feed),
r AS (SELECT *, round(adprc_pat_cost, 2) AS p, round(adprc_items_cost, 2) AS i FROM f),
o AS (SELECT *, (p IS NOT NULL AND abs(p) >= 100000) AS p_over, (i IS NOT NULL AND abs(i) >= 10000) AS i_over FROM r)
SELECT feed_seq,
       nullif(upper(regexp_replace(action, '^\s+|\s+$', '', 'g')), '') AS action,
       adprc_no,
       nullif(regexp_replace(adprc_date_time, '^\s+|\s+$', '', 'g'), '') AS adprc_date_time,
       CASE WHEN p_over THEN NULL ELSE CAST(p AS DECIMAL(7, 2)) END AS adprc_pat_cost,
       CASE WHEN i_over THEN NULL ELSE CAST(i AS DECIMAL(6, 2)) END AS adprc_items_cost,
       adm_no, proc_code,
       CASE WHEN p_over AND i_over THEN 'adprc_pat_cost,adprc_items_cost'
            WHEN p_over THEN 'adprc_pat_cost' WHEN i_over THEN 'adprc_items_cost' END AS overflow
FROM o
