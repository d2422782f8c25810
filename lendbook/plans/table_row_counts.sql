-- Exact row count of every lender table.
SELECT 'kontract' AS table_name, COUNT(*) AS n FROM kontract
UNION ALL
SELECT 'kontstate' AS table_name, COUNT(*) AS n FROM kontstate
UNION ALL
SELECT 'knclient' AS table_name, COUNT(*) AS n FROM knclient
UNION ALL
SELECT 'knaktlist' AS table_name, COUNT(*) AS n FROM knaktlist
UNION ALL
SELECT 'debt_lines' AS table_name, COUNT(*) AS n FROM debt_lines
UNION ALL
SELECT 'kn_operbook' AS table_name, COUNT(*) AS n FROM kn_operbook
UNION ALL
SELECT 'ref_account' AS table_name, COUNT(*) AS n FROM ref_account
UNION ALL
SELECT 'sys_accbalance' AS table_name, COUNT(*) AS n FROM sys_accbalance
UNION ALL
SELECT 'extsysmain' AS table_name, COUNT(*) AS n FROM extsysmain
UNION ALL
SELECT 'operlist' AS table_name, COUNT(*) AS n FROM operlist
UNION ALL
SELECT 'contdata_log' AS table_name, COUNT(*) AS n FROM contdata_log
UNION ALL
SELECT 'routine_sources' AS table_name, COUNT(*) AS n FROM routine_sources
