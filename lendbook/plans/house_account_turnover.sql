-- Daily debit and credit turnover of house accounts over active postings.
WITH d AS (SELECT kob_ol_date AS day, kob_acc_dt AS acc_id, SUM(kob_summa) AS s, COUNT(*) AS n
           FROM kn_operbook WHERE kob_ol_is_active = 1 GROUP BY 1, 2),
c AS (SELECT kob_ol_date AS day, kob_acc_kt AS acc_id, SUM(kob_summa) AS s, COUNT(*) AS n
      FROM kn_operbook WHERE kob_ol_is_active = 1 GROUP BY 1, 2)
SELECT COALESCE(d.day, c.day) AS day, a.acc_id, a.acc_code,
  CAST(COALESCE(d.s, 0) AS DECIMAL(28,2)) AS debit_sum, COALESCE(d.n, 0) AS debit_count,
  CAST(COALESCE(c.s, 0) AS DECIMAL(28,2)) AS credit_sum, COALESCE(c.n, 0) AS credit_count
FROM d FULL OUTER JOIN c ON d.day = c.day AND d.acc_id = c.acc_id
JOIN ref_account a ON a.acc_id = COALESCE(d.acc_id, c.acc_id)
WHERE a.acc_object_kind = 0
