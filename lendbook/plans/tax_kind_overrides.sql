-- Distinct balance prefix, system account and tax flag under balance prefixes 20701, 20501, 20202.
SELECT DISTINCT substr(a.acc_code, 1, 5) AS bal, s.sab_full_code, s.sab_tax_kind
FROM ref_account a JOIN sys_accbalance s ON s.sab_id = a.acc_from_sab_id
WHERE a.acc_code LIKE '20701%' OR a.acc_code LIKE '20501%' OR a.acc_code LIKE '20202%'
