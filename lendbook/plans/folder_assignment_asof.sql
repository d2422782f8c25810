-- Assignment of every loan folder on 2026-06-30: latest begin, then larger id.
SELECT kf_id, kal_id, kal_new_reg_id, kal_new_kf_officer, kal_new_kf_name FROM (
  SELECT kal_from_kf_id AS kf_id, kal_id, kal_new_reg_id, kal_new_kf_officer, kal_new_kf_name,
    ROW_NUMBER() OVER (PARTITION BY kal_from_kf_id ORDER BY kal_date DESC, kal_id DESC) AS rn
  FROM knaktlist
  WHERE is_delete = 0 AND DATE '2026-06-30' BETWEEN kal_date AND kal_date_end)
WHERE rn = 1
