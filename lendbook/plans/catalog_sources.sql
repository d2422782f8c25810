-- View, procedure and non-system trigger sources of the production catalog.
SELECT routine_kind AS kind, rtrim(routine_name) AS name, relation_name, routine_source AS source
FROM routine_sources
WHERE catalog_id = 'prod' AND COALESCE(system_flag, 0) = 0
