-- Message-linked operations and their direct children, one level down, deleted ones kept.
SELECT h.ol_from_esm_id AS esm_id, h.ol_id AS head_ol_id, o.ol_id, o.ol_parent_id, o.ol_date,
  o.ol_oper_type, o.ol_oper_subtype, o.is_delete
FROM operlist h JOIN operlist o ON (o.ol_id = h.ol_id OR o.ol_parent_id = h.ol_id)
WHERE h.ol_from_esm_id IS NOT NULL
