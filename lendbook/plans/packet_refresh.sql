-- Second run of the accounting export for 2026-01-01 .. 2026-03-31: days with exportable postings
-- that reached the ledger since 2026-04-01 are rebuilt, all others kept.
WITH e AS (
SELECT p.*
FROM kn_operbook p
JOIN ref_account ad ON ad.acc_id = p.kob_acc_dt
JOIN ref_account ak ON ak.acc_id = p.kob_acc_kt
JOIN sys_accbalance sd ON sd.sab_id = ad.acc_from_sab_id
JOIN sys_accbalance sk ON sk.sab_id = ak.acc_from_sab_id
WHERE p.kob_ol_is_active = 1
  AND NOT (sd.sab_full_code IN ('Банк.Корсчет', 'Банк.РасчетныйСчет') AND sk.sab_full_code = 'ПС.Погашено')
  AND (COALESCE(sd.sab_export_1c = 1, FALSE) OR COALESCE(sk.sab_export_1c = 1, FALSE)
    OR COALESCE(ad.acc_code LIKE '20701%', FALSE) OR COALESCE(ak.acc_code LIKE '20701%', FALSE)
    OR COALESCE((ad.acc_code LIKE '45505%' OR ad.acc_code LIKE '45507%' OR ad.acc_code LIKE '47427%')
                AND ak.acc_code LIKE '20501%' AND ak.acc_from_reg_id <> 1010100, FALSE)
    OR (substr(ad.acc_code, 1, 5) = '47422' AND substr(ak.acc_code, 1, 5) = '70601')
    OR (substr(ad.acc_code, 1, 5) = '60322' AND substr(ak.acc_code, 1, 5) = '20202')
    OR (substr(ad.acc_code, 1, 5) = '70606' AND substr(ak.acc_code, 1, 5) = '60312')
    OR (substr(ad.acc_code, 1, 5) = '61214' AND substr(ak.acc_code, 1, 5) = '47423')
    OR (substr(ad.acc_code, 1, 5) = '20501' AND substr(ak.acc_code, 1, 5) = '30232'))
), lines AS (
  SELECT kob_ol_date AS pck_date, kob_acc_dt, kob_acc_kt, kob_detail_id, sum(kob_summa) AS summa,
         count(*) FILTER (kob_insert_ts >= TIMESTAMP '2026-04-01') AS late
  FROM e GROUP BY ALL
)
SELECT CAST(day AS DATE) AS pck_date, CASE WHEN coalesce(sum(late), 0) > 0 THEN 'rebuild' ELSE 'keep' END AS action,
       CAST(coalesce(sum(late), 0) AS BIGINT) AS late_postings, count(summa) AS lines,
       CAST(coalesce(sum(summa), 0) AS DECIMAL(28, 2)) AS summa
FROM generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) t(day)
LEFT JOIN lines ON pck_date = CAST(day AS DATE)
GROUP BY day
