-- Heading and body of every listed routine source.
SELECT routine_kind AS kind, rtrim(routine_name) AS name,
  CASE WHEN routine_kind = 'TRIGGER'
       THEN '-- TRIGGER ' || rtrim(routine_name) || ' ON ' || COALESCE(relation_name, '')
       ELSE '-- ' || routine_kind || ' ' || rtrim(routine_name) END AS heading,
  COALESCE(routine_source, '-- source text is not available') AS body
FROM routine_sources
WHERE catalog_id = 'prod' AND COALESCE(system_flag, 0) = 0
  AND NOT (routine_kind = 'VIEW' AND routine_source IS NULL)
