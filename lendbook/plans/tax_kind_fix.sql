-- System accounts with tax flag 1 set on the three target accounts where it differs.
SELECT sab_id, sab_full_code, sab_name, sab_export_1c,
  CASE WHEN sab_full_code IN ('Касса.Основная', 'Банк.РасчетныйСчет', 'Банк.ЦифровойСчет')
        AND sab_tax_kind IS DISTINCT FROM 1 THEN 1 ELSE sab_tax_kind END AS sab_tax_kind,
  CASE WHEN sab_full_code IN ('Касса.Основная', 'Банк.РасчетныйСчет', 'Банк.ЦифровойСчет')
        AND sab_tax_kind IS DISTINCT FROM 1 THEN 1 ELSE 0 END AS changed
FROM sys_accbalance
