-- Charges and revenue per procedure code and month.
SELECT proc_code, strftime(adprc_date_time, '%Y-%m') AS month, count(*) AS charges,
       CAST(coalesce(sum(adprc_pat_cost), 0) AS DECIMAL(17, 2)) AS patient_revenue,
       CAST(coalesce(sum(adprc_items_cost), 0) AS DECIMAL(16, 2)) AS item_revenue
FROM (SELECT DISTINCT * FROM adm_prc) WHERE proc_code IS NOT NULL GROUP BY 1, 2
