-- Every routine each routine reaches through chains of calls, with the fewest hops.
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
  WHERE w.hops < 64)
SELECT caller, callee, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY caller, callee
