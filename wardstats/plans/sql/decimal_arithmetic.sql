-- Charge totals and price-band bounds in exact decimals.
SELECT c.adprc_no, c.proc_code, c.adprc_pat_cost + c.adprc_items_cost AS total_cost,
       p.proc_std_cost * 0.8 AS lower_bound, p.proc_std_cost * 1.2 AS upper_bound
FROM (SELECT DISTINCT * FROM adm_prc) c JOIN proc_catalog p ON p.proc_code = c.proc_code
