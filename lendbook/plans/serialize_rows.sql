-- Every posting as one masked, pipe-separated line of text.
SELECT kob_id AS first,
  COALESCE(CAST(kob_id AS VARCHAR), '<NULL>') || '|' ||
  COALESCE(CAST(kob_from_ol_id AS VARCHAR), '<NULL>') || '|' ||
  COALESCE(strftime(kob_ol_date, '%Y-%m-%d'), '<NULL>') || '|' ||
  COALESCE(CAST(kob_ol_is_active AS VARCHAR), '<NULL>') || '|' ||
  COALESCE(CAST(kob_acc_dt AS VARCHAR), '<NULL>') || '|' ||
  COALESCE(CAST(kob_acc_kt AS VARCHAR), '<NULL>') || '|' ||
  COALESCE(CAST(kob_detail_id AS VARCHAR), '<NULL>') || '|' ||
  '*** MASKED ***|*** MASKED ***|*** MASKED ***|*** MASKED ***|' ||
  COALESCE(strftime(kob_insert_ts, '%Y-%m-%d %H:%M:%S.%f'), '<NULL>') AS row_text
FROM kn_operbook
