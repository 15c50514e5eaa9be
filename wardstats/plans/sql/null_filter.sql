-- Stays without a discharge.
SELECT DISTINCT * FROM admission WHERE adm_discharge IS NULL
