-- Charges priced above 1.2 or below 0.8 times their standard cost.
SELECT c.proc_code, c.adprc_no, c.adprc_date_time, c.adprc_pat_cost, c.adprc_items_cost, c.adm_no, p.proc_std_cost
FROM (SELECT DISTINCT * FROM adm_prc) c JOIN proc_catalog p ON p.proc_code = c.proc_code
WHERE c.adprc_pat_cost > p.proc_std_cost * 1.2 OR c.adprc_pat_cost < p.proc_std_cost * 0.8
