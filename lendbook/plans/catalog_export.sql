-- Outcome of the full catalog export of every table.
WITH cols AS (
  SELECT table_name, CAST(column_index AS INTEGER) AS pos, column_name,
    CASE WHEN data_type LIKE 'STRUCT(%'
         THEN replace(replace(replace(replace(replace(replace(regexp_replace(replace(lower(data_type), 'struct(', 'struct<'), '\)$', '>'),
              ', ', ','), ' ', ':'), ':integer', ':int'), ':varchar', ':string'), ':timestamp', ':timestamp_ntz'), ':smallint', ':smallint')
         WHEN data_type = 'INTEGER' THEN 'int'
         WHEN data_type = 'VARCHAR' THEN 'string'
         WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(data_type) END AS type,
    data_type AS duck_type
  FROM duckdb_columns() WHERE table_name IN ('kontract', 'kontstate', 'knclient', 'knaktlist', 'debt_lines', 'kn_operbook', 'ref_account', 'sys_accbalance', 'extsysmain', 'operlist', 'contdata_log', 'routine_sources')),
w AS (SELECT table_name, CAST(COUNT(*) AS INTEGER) AS n_columns FROM cols GROUP BY table_name),
c AS (
  SELECT 'kontract' AS table_name, COUNT(*) AS row_count FROM kontract
  UNION ALL
  SELECT 'kontstate' AS table_name, COUNT(*) AS row_count FROM kontstate
  UNION ALL
  SELECT 'knclient' AS table_name, COUNT(*) AS row_count FROM knclient
  UNION ALL
  SELECT 'knaktlist' AS table_name, COUNT(*) AS row_count FROM knaktlist
  UNION ALL
  SELECT 'debt_lines' AS table_name, COUNT(*) AS row_count FROM debt_lines
  UNION ALL
  SELECT 'kn_operbook' AS table_name, COUNT(*) AS row_count FROM kn_operbook
  UNION ALL
  SELECT 'ref_account' AS table_name, COUNT(*) AS row_count FROM ref_account
  UNION ALL
  SELECT 'sys_accbalance' AS table_name, COUNT(*) AS row_count FROM sys_accbalance
  UNION ALL
  SELECT 'extsysmain' AS table_name, COUNT(*) AS row_count FROM extsysmain
  UNION ALL
  SELECT 'operlist' AS table_name, COUNT(*) AS row_count FROM operlist
  UNION ALL
  SELECT 'contdata_log' AS table_name, COUNT(*) AS row_count FROM contdata_log
  UNION ALL
  SELECT 'routine_sources' AS table_name, COUNT(*) AS row_count FROM routine_sources)
SELECT upper(c.table_name) AS relation_name, w.n_columns, c.row_count, LEAST(1000, c.row_count) AS rows_written, 'ok' AS status
FROM c JOIN w ON w.table_name = c.table_name
