-- Production routine names and table columns containing 'ka', case ignored.
SELECT DISTINCT * FROM (
  SELECT routine_kind AS object_kind, trim(routine_name) AS name
  FROM routine_sources WHERE catalog_id = 'prod'
  UNION ALL
  SELECT 'COLUMN', table_name || '.' || column_name FROM duckdb_columns()
  WHERE table_name IN ('kontract', 'kontstate', 'knclient', 'knaktlist', 'debt_lines', 'kn_operbook',
                       'ref_account', 'sys_accbalance', 'extsysmain', 'operlist', 'contdata_log',
                       'routine_sources'))
WHERE contains(lower(name), 'ka')
