-- The 14 production routines naming the most hub tables (at least 2), ties by name.
WITH w AS (
  SELECT trim(routine_name) AS name, routine_kind AS kind,
    list_distinct(list_transform(regexp_extract_all(routine_source, '[\p{L}\p{Nd}_$]+'), lambda x: upper(x))) AS words
  FROM routine_sources WHERE catalog_id = 'prod' AND routine_source IS NOT NULL),
h AS (
  SELECT name, kind, CAST(len(list_intersect(words, ['KONTRACT', 'KONTSTATE', 'KNCLIENT', 'KNAKTLIST',
    'OPERKRED', 'KN_OPERBOOK', 'REF_ACCOUNT', 'OPERLIST', 'EXTSYSMAIN', 'CONTDATA'])) AS INTEGER) AS hubs
  FROM w)
SELECT name, kind, hubs FROM h WHERE hubs >= 2 ORDER BY hubs DESC, name LIMIT 14
