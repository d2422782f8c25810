-- The recency column of every table and the rule that chose it.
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
cand AS (
  SELECT table_name, pos, column_name,
    CASE WHEN upper(column_name) LIKE '%ИЗМЕН%' OR upper(column_name) LIKE '%ОБНОВ%' OR upper(column_name) LIKE '%MODIF%' OR upper(column_name) LIKE '%UPDATE%' THEN 3
         WHEN upper(column_name) LIKE '%СОЗДАН%' OR upper(column_name) LIKE '%CREATE%' OR upper(column_name) LIKE '%ДАТА%' OR upper(column_name) LIKE '%DATE%' THEN 2
         ELSE 1 END AS score
  FROM cols WHERE duck_type IN ('DATE', 'TIMESTAMP')),
best AS (SELECT table_name, column_name, 'score' || score AS rule,
  ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY score DESC, pos) AS rn FROM cand)
SELECT c.table_name, COALESCE(b.column_name, c.column_name) AS column_name, COALESCE(b.rule, 'first_column') AS rule
FROM cols c LEFT JOIN best b ON b.table_name = c.table_name AND b.rn = 1
WHERE c.pos = 1
