-- Stays with computed and renamed columns.
SELECT adm_no AS "Stay Number", adm_date_time AS "Admitted At",
       date_diff('second', adm_date_time, adm_discharge) AS "Length In Seconds", adm_total_cost AS "Stored Bill"
FROM (SELECT DISTINCT * FROM admission)
