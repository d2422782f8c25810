-- Production procedures by name-prefix category with their parameter counts.
WITH p AS (
  SELECT upper(trim(routine_name)) AS uname, param_count
  FROM routine_sources WHERE catalog_id = 'prod' AND routine_kind = 'PROCEDURE'),
o AS (SELECT *, CASE WHEN strpos(uname, '_') > 0 THEN substr(uname, 1, strpos(uname, '_')) END AS own FROM p),
s AS (SELECT own, COUNT(*) AS n FROM o WHERE own IS NOT NULL GROUP BY own),
c AS (
  SELECT o.param_count,
    CASE WHEN starts_with(uname, 'RPT_') THEN 'RPT_' WHEN starts_with(uname, 'LN_') THEN 'LN_'
         WHEN starts_with(uname, 'PAY_') THEN 'PAY_' WHEN starts_with(uname, 'LED_') THEN 'LED_'
         WHEN s.n >= 5 THEN o.own ELSE 'other' END AS category
  FROM o LEFT JOIN s ON s.own = o.own)
SELECT category, COUNT(*) AS routines, AVG(param_count) AS avg_params,
  CAST(MAX(param_count) AS INTEGER) AS max_params
FROM c GROUP BY category
