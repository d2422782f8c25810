-- The lender's tables and the views of the production routine catalog.
SELECT upper(t) AS relation_name, 'TABLE' AS kind FROM (VALUES ('kontract'), ('kontstate'), ('knclient'), ('knaktlist'), ('debt_lines'), ('kn_operbook'), ('ref_account'), ('sys_accbalance'), ('extsysmain'), ('operlist'), ('contdata_log'), ('routine_sources')) v(t)
UNION ALL
SELECT DISTINCT trim(routine_name), 'VIEW' FROM routine_sources WHERE catalog_id = 'prod' AND routine_kind = 'VIEW'
