-- Routines found in only one of the two catalog exports or in both, and whether the source changed.
WITH a AS (SELECT DISTINCT routine_kind AS kind, trim(routine_name) AS name, routine_source AS src
           FROM routine_sources WHERE catalog_id = 'prod'),
b AS (SELECT DISTINCT routine_kind AS kind, trim(routine_name) AS name, routine_source AS src
      FROM routine_sources WHERE catalog_id = 'copy')
SELECT COALESCE(a.kind, b.kind) AS kind, COALESCE(a.name, b.name) AS name,
  CASE WHEN a.name IS NOT NULL AND b.name IS NOT NULL THEN 'both'
       WHEN a.name IS NOT NULL THEN 'only_prod' ELSE 'only_copy' END AS side,
  CASE WHEN a.name IS NOT NULL AND b.name IS NOT NULL THEN a.src IS NOT DISTINCT FROM b.src END AS same_source
FROM a FULL OUTER JOIN b ON a.kind = b.kind AND a.name = b.name
