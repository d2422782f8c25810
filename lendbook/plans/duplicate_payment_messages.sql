-- Transactions delivered more than once, with the copies processed as payments.
SELECT esm_trans_id, COUNT(*) AS copies, MIN(esm_id) AS first_esm_id, MAX(esm_id) AS last_esm_id,
  MIN(esm_date) AS first_date, MAX(esm_date) AS last_date,
  COUNT(*) FILTER (WHERE esm_action = 'pay' AND esm_status = 1) AS processed_pays
FROM extsysmain WHERE esm_trans_id IS NOT NULL
GROUP BY esm_trans_id HAVING COUNT(*) > 1
