-- Active postings of 2026-03-16 touching a 20701 account, by debit and credit code.
SELECT ad.acc_code AS acc_dt, ak.acc_code AS acc_kt,
  CAST(SUM(p.kob_summa) AS DECIMAL(28,2)) AS summa, COUNT(*) AS cnt
FROM kn_operbook p
JOIN ref_account ad ON ad.acc_id = p.kob_acc_dt
JOIN ref_account ak ON ak.acc_id = p.kob_acc_kt
WHERE p.kob_ol_date = DATE '2026-03-16' AND p.kob_ol_is_active = 1
  AND (ad.acc_code LIKE '20701%' OR ak.acc_code LIKE '20701%')
GROUP BY ad.acc_code, ak.acc_code
