-- Days whose postings reached the ledger after the day ended.
SELECT kob_ol_date, COUNT(*) AS late_count, CAST(SUM(kob_summa) AS DECIMAL(28,2)) AS late_summa,
  CAST(MAX(CAST(kob_insert_ts AS DATE) - kob_ol_date) AS INTEGER) AS max_delay_days,
  MAX(kob_insert_ts) AS last_insert_ts
FROM kn_operbook
WHERE CAST(kob_insert_ts AS DATE) > kob_ol_date
GROUP BY kob_ol_date
