-- Every version of every client contact, from a change feed of which only the new values are used.
WITH changes AS (
  SELECT DISTINCT lsn, ts, op = 'D' AS deleted, CASE WHEN op = 'D' THEN before.cda_id ELSE after.cda_id END AS cda_id,
         CASE WHEN op != 'D' THEN after END AS image
  FROM contdata_log WHERE op IN ('I', 'U', 'D')
), linked AS (
  SELECT *, lead(ts) OVER w AS valid_to, lag(image.cda_from_clt_id) OVER w AS prev_clt_id
  FROM changes WHERE cda_id IS NOT NULL
  WINDOW w AS (PARTITION BY cda_id ORDER BY ts, lsn)
)
SELECT lsn, cda_id, ts AS valid_from, valid_to, image.cda_from_c_id AS c_id, image.cda_from_clt_id AS clt_id, prev_clt_id,
       image.cda_from_clt_id IS DISTINCT FROM prev_clt_id AS changed, image.cda_cont_kind AS cont_kind,
       image.cda_is_main AS is_main, image.cda_is_delete AS is_delete, image.cda_value AS value
FROM linked WHERE NOT deleted
