-- Price-list rows breaking a declared column limit, failing columns listed in order.
WITH f AS (
    SELECT *, list_filter([
        CASE WHEN proc_code IS NULL OR abs(proc_code) >= 100000 THEN 'proc_code' END,
        CASE WHEN proc_name IS NULL OR proc_name = '' OR length(proc_name) > 100 THEN 'proc_name' END,
        CASE WHEN proc_description IS NULL OR proc_description = '' OR length(proc_description) > 300
             THEN 'proc_description' END,
        CASE WHEN proc_time IS NULL OR proc_time < 0 OR proc_time > 999 THEN 'proc_time' END], lambda x: x IS NOT NULL) AS v
    FROM proc_catalog)
SELECT proc_code, proc_name, proc_description, proc_time, array_to_string(v, ',') AS violations
FROM f WHERE len(v) > 0
