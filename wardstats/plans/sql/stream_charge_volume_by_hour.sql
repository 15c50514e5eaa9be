-- Distinct charge inserts per hour of arrival, with the summed patient cost as delivered.
SELECT date_trunc('hour', received_at) AS hour, count(*) AS inserts,
       CAST(coalesce(sum(adprc_pat_cost), 0) AS DECIMAL(22, 3)) AS patient_cost
FROM (SELECT DISTINCT * FROM charge_feed)
WHERE upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'INSERT'
GROUP BY 1
