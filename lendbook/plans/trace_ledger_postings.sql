-- Main-ledger postings of every traced operation with both codes and system accounts.
WITH t AS (
  SELECT h.ol_from_esm_id AS esm_id, h.ol_id AS head_ol_id, o.ol_id
  FROM operlist h JOIN operlist o ON (o.ol_id = h.ol_id OR o.ol_parent_id = h.ol_id)
  WHERE h.ol_from_esm_id IS NOT NULL)
SELECT t.esm_id, t.head_ol_id, t.ol_id, p.kob_id, p.kob_ol_is_active, p.kob_ol_date,
  ad.acc_code AS dt_acc_code, ak.acc_code AS kt_acc_code,
  sd.sab_full_code AS dt_sab_code, sk.sab_full_code AS kt_sab_code,
  p.kob_summa, p.kob_summa_tax_dt, p.kob_summa_tax_kt
FROM t
JOIN kn_operbook p ON p.kob_from_ol_id = t.ol_id
JOIN ref_account ad ON ad.acc_id = p.kob_acc_dt
JOIN ref_account ak ON ak.acc_id = p.kob_acc_kt
JOIN sys_accbalance sd ON sd.sab_id = ad.acc_from_sab_id
JOIN sys_accbalance sk ON sk.sab_id = ak.acc_from_sab_id
