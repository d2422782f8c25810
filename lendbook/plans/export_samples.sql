-- Manifest of the CSV sample export: up to 1000 rows of every table.
SELECT 'kontract' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM kontract
UNION ALL
SELECT 'kontstate' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM kontstate
UNION ALL
SELECT 'knclient' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM knclient
UNION ALL
SELECT 'knaktlist' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM knaktlist
UNION ALL
SELECT 'debt_lines' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM debt_lines
UNION ALL
SELECT 'kn_operbook' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM kn_operbook
UNION ALL
SELECT 'ref_account' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM ref_account
UNION ALL
SELECT 'sys_accbalance' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM sys_accbalance
UNION ALL
SELECT 'extsysmain' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM extsysmain
UNION ALL
SELECT 'operlist' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM operlist
UNION ALL
SELECT 'contdata_log' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM contdata_log
UNION ALL
SELECT 'routine_sources' AS table_name, LEAST(1000, COUNT(*)) AS rows_written, 'ok' AS status FROM routine_sources
