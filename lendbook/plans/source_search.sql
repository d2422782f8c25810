-- Routines of both catalogs whose name or source contains 'kontst' in any case, with the number found of their kind.
WITH found AS (
  SELECT DISTINCT catalog_id, routine_kind AS object_kind, trim(routine_name) AS name,
         contains(lower(trim(routine_name)), 'kontst') AS in_name,
         coalesce(contains(lower(routine_source), 'kontst'), FALSE) AS in_source
  FROM routine_sources
)
SELECT *, count(*) OVER (PARTITION BY object_kind) AS of_kind FROM found WHERE in_name OR in_source
