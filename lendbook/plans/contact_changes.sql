-- Real changes to a client's main mobile contact in the change feed.
WITH feed AS (SELECT DISTINCT * FROM contdata_log)
SELECT lsn, ts, CAST(ts AS DATE) AS event_date, after.cda_from_c_id AS c_id,
  before.cda_from_clt_id AS old_clt_id, after.cda_from_clt_id AS new_clt_id
FROM feed
WHERE ((op = 'I' AND after.cda_from_clt_id IS NOT NULL)
    OR (op = 'U' AND before.cda_from_clt_id IS DISTINCT FROM after.cda_from_clt_id))
  AND after.cda_cont_kind = 0 AND after.cda_is_main = 1 AND after.cda_is_delete = 0
