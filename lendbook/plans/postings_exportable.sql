-- Active postings that the accounting export takes.
SELECT p.kob_id, p.kob_ol_date, p.kob_acc_dt, p.kob_acc_kt, p.kob_detail_id,
  p.kob_summa, p.kob_summa_val, p.kob_summa_tax_dt, p.kob_summa_tax_kt,
  ad.acc_code AS dt_acc_code, ad.acc_from_reg_id AS dt_reg_id, sd.sab_full_code AS dt_sab_code,
  sd.sab_export_1c AS dt_export,
  ak.acc_code AS kt_acc_code, ak.acc_from_reg_id AS kt_reg_id, sk.sab_full_code AS kt_sab_code,
  sk.sab_export_1c AS kt_export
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
