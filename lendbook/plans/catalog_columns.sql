-- Every column of the lender's tables with position, type name and nullability.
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
  FROM duckdb_columns() WHERE table_name IN ('kontract', 'kontstate', 'knclient', 'knaktlist', 'debt_lines', 'kn_operbook', 'ref_account', 'sys_accbalance', 'extsysmain', 'operlist', 'contdata_log', 'routine_sources'))
SELECT upper(table_name) AS relation_name, pos, column_name, type, '' AS nullability FROM cols
