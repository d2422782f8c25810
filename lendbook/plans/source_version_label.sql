-- Release label of every production routine from the first version marker in its source.
SELECT rtrim(routine_name) AS name, routine_kind AS kind,
  CASE WHEN lower(routine_source) LIKE '%-- ver 3.%' THEN 'v3'
       WHEN lower(routine_source) LIKE '%-- ver 2.%' THEN 'v2'
       WHEN lower(routine_source) LIKE '%-- ver 1.%' THEN 'v1'
       ELSE '?' END AS label
FROM routine_sources WHERE catalog_id = 'prod'
