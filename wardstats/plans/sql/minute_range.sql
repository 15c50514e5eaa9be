-- Stays admitted from 2021-09-11 10:00 to 2021-09-14 18:00, both minutes included.
SELECT DISTINCT * FROM admission
WHERE adm_date_time >= TIMESTAMP '2021-09-11 10:00:00' AND adm_date_time < TIMESTAMP '2021-09-14 18:01:00'
