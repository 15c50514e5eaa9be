-- Latest procedure start per stay.
SELECT adm_no, max(adprc_date_time) AS latest_procedure FROM adm_prc GROUP BY adm_no
