-- Active postings of known contracts with the state, region and officer in force on their own day.
WITH p AS (
  SELECT kob_id, kob_ol_date, kob_detail_id AS k_id, k_from_kf_id AS kf_id, kob_summa
  FROM kn_operbook JOIN kontract ON k_id = kob_detail_id
  WHERE kob_ol_is_active = 1
), s AS (
  SELECT kob_id, ks_id, ks_state
  FROM p JOIN kontstate ON ks_from_k_id = k_id AND ks_ol_is_delete = 0
                       AND kob_ol_date BETWEEN CAST(ks_date_begin AS DATE) AND ks_date_end
  QUALIFY row_number() OVER (PARTITION BY kob_id ORDER BY ks_date_begin DESC, ks_id DESC) = 1
), f AS (
  SELECT kob_id, kal_new_reg_id AS reg_id, kal_new_kf_officer AS officer
  FROM p JOIN knaktlist ON kal_from_kf_id = kf_id AND is_delete = 0 AND kob_ol_date BETWEEN kal_date AND kal_date_end
  QUALIFY row_number() OVER (PARTITION BY kob_id ORDER BY kal_date DESC, kal_id DESC) = 1
)
SELECT kob_id, kob_ol_date, k_id, kob_summa, ks_id, ks_state, reg_id, officer
FROM p LEFT JOIN s USING (kob_id) LEFT JOIN f USING (kob_id)
