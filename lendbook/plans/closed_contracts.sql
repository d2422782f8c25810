-- Closed contracts of region 1010200 on 2026-06-30 whose folder has nothing active
-- and whose client holds no active approved share.
WITH asg AS (
  SELECT kal_from_kf_id, kal_new_kf_name, kal_new_kf_officer,
    ROW_NUMBER() OVER (PARTITION BY kal_from_kf_id ORDER BY kal_date DESC, kal_id DESC) AS rn
  FROM knaktlist
  WHERE is_delete = 0 AND kal_new_reg_id = 1010200
    AND DATE '2026-06-30' BETWEEN kal_date AND kal_date_end)
SELECT k.k_id, k.k_from_c_id AS c_id, k.k_from_kf_id AS kf_id, a.kal_new_kf_name, a.kal_new_kf_officer
FROM kontract k
JOIN asg a ON a.kal_from_kf_id = k.k_from_kf_id AND a.rn = 1
WHERE EXISTS (SELECT 1 FROM kontstate s WHERE s.ks_from_k_id = k.k_id AND s.ks_ol_is_delete = 0
              AND s.ks_state = 2
              AND DATE '2026-06-30' BETWEEN CAST(s.ks_date_begin AS DATE) AND s.ks_date_end)
  AND EXISTS (SELECT 1 FROM knclient c WHERE c.kc_from_k_id = k.k_id)
  AND NOT EXISTS (SELECT 1 FROM kontract k2 JOIN kontstate s2 ON s2.ks_from_k_id = k2.k_id
                  WHERE k2.k_from_kf_id = k.k_from_kf_id AND s2.ks_ol_is_delete = 0
                    AND s2.ks_state = 1 AND s2.ks_date_begin <= TIMESTAMP '2026-06-30 00:00:00'
                    AND DATE '2026-06-30' <= s2.ks_date_end)
  AND NOT EXISTS (SELECT 1 FROM knclient c2 JOIN kontstate s3 ON s3.ks_from_k_id = c2.kc_from_k_id
                  WHERE c2.kc_from_c_id = k.k_from_c_id AND c2.kc_amount_approved > 0
                    AND s3.ks_ol_is_delete = 0 AND s3.ks_state = 1
                    AND DATE '2026-06-30' BETWEEN CAST(s3.ks_date_begin AS DATE) AND s3.ks_date_end)
