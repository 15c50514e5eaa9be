-- Standard costs as currency text.
SELECT proc_code, CASE WHEN proc_std_cost < 0 THEN '-$' ELSE '$' END
         || regexp_replace(CAST(abs(proc_std_cost) AS VARCHAR), '^0\.', '.') AS price
FROM proc_catalog
