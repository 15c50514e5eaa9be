-- The price list conformed to its declared types, with the columns each row breaks.
WITH v AS (SELECT proc_code, nullif(proc_name, '') AS proc_name, nullif(proc_description, '') AS proc_description,
                  proc_time, CAST(round(proc_std_cost, 2) AS DECIMAL(7, 2)) AS proc_std_cost FROM proc_catalog),
f AS (SELECT *, list_filter([
        CASE WHEN proc_code IS NULL OR abs(proc_code) >= 100000 THEN 'proc_code' END,
        CASE WHEN proc_name IS NULL OR length(proc_name) > 100 THEN 'proc_name' END,
        CASE WHEN proc_description IS NULL OR length(proc_description) > 300 THEN 'proc_description' END,
        CASE WHEN proc_time IS NULL OR abs(proc_time) >= 1000 THEN 'proc_time' END,
        CASE WHEN proc_std_cost IS NULL THEN 'proc_std_cost' END], lambda x: x IS NOT NULL) AS l FROM v)
SELECT proc_code, proc_name, proc_description, proc_time, proc_std_cost,
       CASE WHEN len(l) > 0 THEN array_to_string(l, ',') END AS violations
FROM f
