-- Every operation below each message-linked operation, with the fewest parent steps.
WITH RECURSIVE walk(esm_id, root_ol_id, ol_id, depth) AS (
  SELECT ol_from_esm_id, ol_id, ol_id, 0 FROM operlist WHERE ol_from_esm_id IS NOT NULL
  UNION
  SELECT w.esm_id, w.root_ol_id, o.ol_id, w.depth + 1
  FROM walk w JOIN operlist o ON o.ol_parent_id = w.ol_id
  WHERE w.depth < 64)
SELECT esm_id, root_ol_id, ol_id, CAST(MIN(depth) AS INTEGER) AS depth
FROM walk GROUP BY esm_id, root_ol_id, ol_id
