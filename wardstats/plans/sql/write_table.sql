-- The price list as stored.
SELECT * FROM proc_catalog
