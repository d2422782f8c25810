-- State version valid on 2026-06-30 for each contract: latest begin, then larger id.
SELECT k_id, ks_id, ks_state, ks_date_begin, ks_date_end FROM (
  SELECT ks_from_k_id AS k_id, ks_id, ks_state, ks_date_begin, ks_date_end,
    ROW_NUMBER() OVER (PARTITION BY ks_from_k_id ORDER BY ks_date_begin DESC, ks_id DESC) AS rn
  FROM kontstate
  WHERE ks_ol_is_delete = 0 AND DATE '2026-06-30' BETWEEN CAST(ks_date_begin AS DATE) AND ks_date_end)
WHERE rn = 1
