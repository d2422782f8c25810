-- Contracts active on 2026-06-30 per participating client, with the approved total.
WITH active AS (
  SELECT DISTINCT ks_from_k_id AS k_id FROM kontstate
  WHERE ks_ol_is_delete = 0 AND ks_state = 1
    AND DATE '2026-06-30' BETWEEN CAST(ks_date_begin AS DATE) AND ks_date_end),
pairs AS (
  SELECT c.kc_from_c_id AS c_id, c.kc_from_k_id AS k_id, MAX(c.kc_amount_approved) AS approved
  FROM knclient c WHERE c.kc_from_k_id IN (SELECT k_id FROM active)
  GROUP BY 1, 2)
SELECT c_id, COUNT(*) AS active_contracts, CAST(SUM(approved) AS DECIMAL(28,2)) AS approved_total
FROM pairs GROUP BY c_id
