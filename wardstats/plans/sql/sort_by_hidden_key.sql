-- The price list, dearest first, with the price as text.
SELECT proc_code, proc_name,
       CASE WHEN proc_std_cost < 0 THEN '-$' ELSE '$' END
         || regexp_replace(CAST(abs(proc_std_cost) AS VARCHAR), '^0\.', '.') AS price
FROM proc_catalog ORDER BY proc_std_cost DESC, proc_code
