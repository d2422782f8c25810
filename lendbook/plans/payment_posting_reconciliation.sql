-- Operations, active postings and posted total of every processed payment.
WITH ops AS (
  SELECT DISTINCT h.ol_from_esm_id AS esm_id, o.ol_id
  FROM operlist h JOIN operlist o ON (o.ol_id = h.ol_id OR o.ol_parent_id = h.ol_id)
  WHERE h.ol_from_esm_id IS NOT NULL AND h.is_delete = 0 AND o.is_delete = 0)
SELECT e.esm_id, e.esm_amount,
  (SELECT COUNT(*) FROM ops WHERE ops.esm_id = e.esm_id) AS ops,
  (SELECT COUNT(*) FROM ops JOIN kn_operbook p ON p.kob_from_ol_id = ops.ol_id
    WHERE ops.esm_id = e.esm_id AND p.kob_ol_is_active = 1) AS postings,
  CAST(COALESCE((SELECT SUM(p.kob_summa) FROM ops JOIN kn_operbook p ON p.kob_from_ol_id = ops.ol_id
    WHERE ops.esm_id = e.esm_id AND p.kob_ol_is_active = 1), 0) AS DECIMAL(28,2)) AS posted_sum
FROM extsysmain e
WHERE e.esm_action = 'pay' AND e.esm_status = 1
