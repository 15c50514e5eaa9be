-- Price-list rows whose code appears in no charge.
SELECT proc_code, proc_name, proc_std_cost FROM proc_catalog p
WHERE NOT EXISTS (SELECT 1 FROM adm_prc c WHERE c.proc_code = p.proc_code)
