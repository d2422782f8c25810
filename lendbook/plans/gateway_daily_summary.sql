-- Per gateway and day: messages, processed payments, amount, fees and resent copies.
WITH p AS (
  SELECT e.esm_id, e.esm_trans_id, e.esm_action, e.esm_project, k.db_id, k.k_pr_code,
    e.esm_status, e.esm_amount, e.esm_date,
    COALESCE(regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_PAYMENT_METHOD=([^\r\n]*)|<MNT_PAYMENT_METHOD>(.*?)</MNT_PAYMENT_METHOD>)', 1) || regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_PAYMENT_METHOD=([^\r\n]*)|<MNT_PAYMENT_METHOD>(.*?)</MNT_PAYMENT_METHOD>)', 2), '') AS method_raw,
    COALESCE(regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_FEE=([^\r\n]*)|<MNT_FEE>(.*?)</MNT_FEE>)', 1) || regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_FEE=([^\r\n]*)|<MNT_FEE>(.*?)</MNT_FEE>)', 2), '') AS fee_raw
  FROM extsysmain e LEFT JOIN kontract k ON k.k_id = e.esm_from_k_id),
m AS (
  SELECT *, CASE WHEN db_id = 81001 THEN lower(trim(method_raw)) ELSE '' END AS method,
    esm_project IN ('payhub', 'tbank', 'wirepay', 'carousel') AS fee_project
  FROM p),
r AS (
  SELECT *,
    CAST(CASE WHEN method = 'cr' THEN 0
         WHEN fee_project THEN -(CASE WHEN trim(fee_raw) = '' THEN 0
                                      ELSE TRY_CAST(trim(fee_raw) AS DECIMAL(18,2)) END) END
      AS DECIMAL(18,2)) AS fee,
    CASE WHEN fee_project THEN 2 ELSE 3 END AS acc_kind,
    CASE esm_project WHEN 'payhub' THEN '51-01/31' WHEN 'tbank' THEN '51-01/32'
      WHEN 'wirepay' THEN '51-01/33' WHEN 'carousel' THEN '51-01/34' WHEN 'kioskpay' THEN '51-01/35'
    END AS project_account
  FROM m),
x AS (
  SELECT *, project_account IS NULL AS skipped,
    CASE WHEN project_account IS NULL THEN NULL
         WHEN method = 'cr' THEN '53-01/1'
         WHEN db_id = 81001 AND lower(k_pr_code) LIKE '%.oivo_pack.%'
           THEN CASE WHEN esm_project = 'wirepay' THEN '51-01/26' ELSE '51-01/24' END
         ELSE project_account END AS debit_account
  FROM r),
f AS (SELECT esm_trans_id, MIN(esm_id) AS first_id FROM extsysmain WHERE esm_trans_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(NULLIF(lower(trim(x.esm_project)), ''), 'unknown') AS project, CAST(x.esm_date AS DATE) AS day,
  COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE x.esm_action = 'pay' AND x.esm_status = 1) AS processed,
  CAST(COALESCE(SUM(x.esm_amount) FILTER (WHERE x.esm_action = 'pay' AND x.esm_status = 1), 0) AS DECIMAL(28,2)) AS processed_amount,
  CAST(COALESCE(SUM(CASE WHEN x.esm_action = 'pay' THEN x.fee END) FILTER (WHERE x.esm_action = 'pay' AND x.esm_status = 1), 0) AS DECIMAL(28,2)) AS fees,
  COUNT(*) FILTER (WHERE f.first_id IS NOT NULL AND x.esm_id <> f.first_id) AS resent
FROM x LEFT JOIN f ON f.esm_trans_id = x.esm_trans_id
GROUP BY 1, 2
