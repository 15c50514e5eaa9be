-- Distinct charges and their summed patient plus item costs per stay.
SELECT adm_no, count(*) AS charges, sum(adprc_pat_cost + adprc_items_cost) AS charged
FROM (SELECT DISTINCT * FROM adm_prc) GROUP BY adm_no
