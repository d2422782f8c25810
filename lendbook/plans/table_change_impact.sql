-- Routines that use a table, or reach one that does through calls, with the fewest calls between.
WITH RECURSIVE edges AS (
WITH r AS (
  SELECT trim(routine_name) AS name, routine_kind, routine_source
  FROM routine_sources WHERE catalog_id = 'prod'),
calls AS (
  SELECT name AS caller, unnest(list_concat(
    regexp_extract_all(routine_source, '(?i)(?:^|[^\p{L}\p{Nd}_$])EXECUTE +PROCEDURE +([\p{L}\p{Nd}_$]+)', 1),
    regexp_extract_all(routine_source, '(?i)(?:^|[^\p{L}\p{Nd}_$])FROM +([\p{L}\p{Nd}_$]+) *\(', 1))) AS x
  FROM r WHERE routine_source IS NOT NULL)
SELECT DISTINCT c.caller, p.name AS callee
FROM calls c JOIN (SELECT DISTINCT name FROM r WHERE routine_kind = 'PROCEDURE') p
  ON upper(p.name) = upper(c.x)
),
walk(caller, callee, hops) AS (
  SELECT caller, callee, 1 FROM edges
  UNION
  SELECT w.caller, e.callee, w.hops + 1 FROM walk w JOIN edges e ON e.caller = w.callee
  WHERE w.hops < 64),
calls AS (SELECT caller, callee, min(hops) AS hops FROM walk GROUP BY ALL),
routines AS (
  SELECT trim(routine_name) AS routine_name, upper(trim(relation_name)) AS relation, upper(routine_source) AS source
  FROM routine_sources WHERE catalog_id = 'prod'),
tables AS (SELECT DISTINCT relation AS table_name FROM routines WHERE relation != ''),
uses AS (
  SELECT DISTINCT table_name, routine_name FROM tables JOIN routines
  ON relation = table_name OR list_contains(regexp_extract_all(source, '[\p{L}\p{Nd}_$]+'), table_name)),
affected AS (
  SELECT table_name, routine_name, 0 AS hops FROM uses
  UNION ALL
  SELECT table_name, caller, hops FROM calls JOIN uses ON routine_name = callee)
SELECT table_name, routine_name, CAST(min(hops) AS INTEGER) AS hops FROM affected GROUP BY ALL
