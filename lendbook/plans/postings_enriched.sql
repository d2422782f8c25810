-- Active postings with account and system-account fields of both sides.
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
