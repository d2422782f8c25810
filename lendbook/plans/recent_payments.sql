-- Five latest posting rows of processed payhub and wirepay payments, head operations only.
SELECT e.esm_id, e.esm_trans_id, e.esm_amount, p.kob_id, p.kob_acc_dt, p.kob_summa
FROM extsysmain e
JOIN operlist o ON o.ol_from_esm_id = e.esm_id AND o.ol_parent_id IS NULL
JOIN kn_operbook p ON p.kob_from_ol_id = o.ol_id
WHERE e.esm_project IN ('payhub', 'wirepay') AND e.esm_action = 'pay' AND e.esm_status = 1
  AND e.esm_trans_id <> 'Tc65d6ea44e4d9b1'
ORDER BY e.esm_id DESC, p.kob_id DESC
LIMIT 5
