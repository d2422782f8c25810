-- Pairs of undeleted state versions of one contract whose day intervals overlap.
SELECT a.ks_from_k_id AS k_id, a.ks_id AS ks_id_a, b.ks_id AS ks_id_b,
  a.ks_state AS state_a, b.ks_state AS state_b
FROM kontstate a JOIN kontstate b
  ON a.ks_from_k_id = b.ks_from_k_id AND a.ks_id < b.ks_id
WHERE a.ks_ol_is_delete = 0 AND b.ks_ol_is_delete = 0
  AND GREATEST(CAST(a.ks_date_begin AS DATE), CAST(b.ks_date_begin AS DATE))
      <= LEAST(COALESCE(a.ks_date_end, DATE '9999-12-31'), COALESCE(b.ks_date_end, DATE '9999-12-31'))
