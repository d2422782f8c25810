-- Tax-accounting flag of every system account with its label.
SELECT sab_id, sab_full_code, sab_tax_kind,
  CASE sab_tax_kind WHEN 0 THEN 'Всегда БУ = НУ' WHEN 1 THEN 'Всегда НУ = 0'
                    WHEN 2 THEN 'НУ может отличаться' END AS tax_kind_name
FROM sys_accbalance
