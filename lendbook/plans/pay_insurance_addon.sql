-- Kyrgyz insurance premium when the product carries insurance and the contract is active on 2026-07-15.
SELECT k.k_id,
  CAST(CASE WHEN k.db_id = 41701
        AND lower(k.k_pr_code) LIKE '%.ipf.%' AND lower(k.k_pr_code) NOT LIKE '%.ignore_insurance.%'
        AND EXISTS (SELECT 1 FROM kontstate s WHERE s.ks_from_k_id = k.k_id AND s.ks_ol_is_delete = 0
                    AND s.ks_state = 1 AND s.ks_date_begin <= TIMESTAMP '2026-07-15 00:00:00'
                    AND DATE '2026-07-15' <= s.ks_date_end)
        AND k.k_insurance_due > 0
       THEN k.k_insurance_due ELSE 0 END AS DECIMAL(18,2)) AS insurance_amount
FROM kontract k
