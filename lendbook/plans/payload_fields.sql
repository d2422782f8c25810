-- Raw payment method and fee of every gateway message.
SELECT e.esm_id, COALESCE(regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_PAYMENT_METHOD=([^\r\n]*)|<MNT_PAYMENT_METHOD>(.*?)</MNT_PAYMENT_METHOD>)', 1) || regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_PAYMENT_METHOD=([^\r\n]*)|<MNT_PAYMENT_METHOD>(.*?)</MNT_PAYMENT_METHOD>)', 2), '') AS method_raw,
  COALESCE(regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_FEE=([^\r\n]*)|<MNT_FEE>(.*?)</MNT_FEE>)', 1) || regexp_extract(e.esm_full_source, '(?s)(?:(?:^|\n)MNT_FEE=([^\r\n]*)|<MNT_FEE>(.*?)</MNT_FEE>)', 2), '') AS fee_raw
FROM extsysmain e
