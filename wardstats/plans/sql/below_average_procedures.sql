-- Procedures cheaper than the mean standard cost (compared exactly), priced as text.
SELECT proc_code, proc_name, proc_description,
       CASE WHEN proc_std_cost < 0 THEN '-$' ELSE '$' END
         || regexp_replace(CAST(abs(proc_std_cost) AS VARCHAR), '^0\.', '.') AS proced_std_cost
FROM proc_catalog
WHERE proc_std_cost * (SELECT count(proc_std_cost) FROM proc_catalog)
      < (SELECT sum(proc_std_cost) FROM proc_catalog)
ORDER BY proc_std_cost DESC, proc_code
