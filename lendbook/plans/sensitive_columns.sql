-- Columns whose names suggest personal or financial data, under both name lists.
WITH cols AS (
  SELECT table_name, CAST(column_index AS INTEGER) AS pos, column_name,
    CASE WHEN data_type LIKE 'STRUCT(%'
         THEN replace(replace(replace(replace(replace(replace(regexp_replace(replace(lower(data_type), 'struct(', 'struct<'), '\)$', '>'),
              ', ', ','), ' ', ':'), ':integer', ':int'), ':varchar', ':string'), ':timestamp', ':timestamp_ntz'), ':smallint', ':smallint')
         WHEN data_type = 'INTEGER' THEN 'int'
         WHEN data_type = 'VARCHAR' THEN 'string'
         WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(data_type) END AS type,
    data_type AS duck_type
  FROM duckdb_columns() WHERE table_name IN ('kontract', 'kontstate', 'knclient', 'knaktlist', 'debt_lines', 'kn_operbook', 'ref_account', 'sys_accbalance', 'extsysmain', 'operlist', 'contdata_log', 'routine_sources'))
SELECT table_name, column_name, (contains(lower(column_name), 'passport') OR contains(lower(column_name), 'паспорт') OR contains(lower(column_name), 'snils') OR contains(lower(column_name), 'снилс') OR contains(lower(column_name), 'inn') OR contains(lower(column_name), 'инн') OR contains(lower(column_name), 'card') OR contains(lower(column_name), 'карт') OR contains(lower(column_name), 'phone') OR contains(lower(column_name), 'телефон') OR contains(lower(column_name), 'email') OR contains(lower(column_name), 'почта') OR contains(lower(column_name), 'address') OR contains(lower(column_name), 'адрес') OR contains(lower(column_name), 'account') OR contains(lower(column_name), 'счет') OR contains(lower(column_name), 'счёт') OR contains(lower(column_name), 'iban') OR contains(lower(column_name), 'fio') OR contains(lower(column_name), 'фио') OR contains(lower(column_name), 'surname') OR contains(lower(column_name), 'фамил') OR contains(lower(column_name), 'name') OR contains(lower(column_name), 'имя') OR contains(lower(column_name), 'отчеств') OR contains(lower(column_name), 'birth') OR contains(lower(column_name), 'рожд') OR contains(lower(column_name), 'salary') OR contains(lower(column_name), 'зарплат') OR contains(lower(column_name), 'доход') OR contains(lower(column_name), 'balance') OR contains(lower(column_name), 'баланс') OR contains(lower(column_name), 'sum') OR contains(lower(column_name), 'сумм') OR contains(lower(column_name), 'amount')) AS flagged_sql,
  (contains(lower(column_name), 'passport') OR contains(lower(column_name), 'pasport') OR contains(lower(column_name), 'паспорт') OR contains(lower(column_name), 'snils') OR contains(lower(column_name), 'снилс') OR contains(lower(column_name), 'inn') OR contains(lower(column_name), 'инн') OR contains(lower(column_name), 'card') OR contains(lower(column_name), 'карт') OR contains(lower(column_name), 'phone') OR contains(lower(column_name), 'телефон') OR contains(lower(column_name), 'tel') OR contains(lower(column_name), 'email') OR contains(lower(column_name), 'e_mail') OR contains(lower(column_name), 'почта') OR contains(lower(column_name), 'address') OR contains(lower(column_name), 'адрес') OR contains(lower(column_name), 'account') OR contains(lower(column_name), 'счет') OR contains(lower(column_name), 'счёт') OR contains(lower(column_name), 'iban') OR contains(lower(column_name), 'rs') OR contains(lower(column_name), 'ks') OR contains(lower(column_name), 'fio') OR contains(lower(column_name), 'фио') OR contains(lower(column_name), 'surname') OR contains(lower(column_name), 'фамил') OR contains(lower(column_name), 'фамилия') OR contains(lower(column_name), 'name') OR contains(lower(column_name), 'имя') OR contains(lower(column_name), 'отчество') OR contains(lower(column_name), 'patronymic') OR contains(lower(column_name), 'birth') OR contains(lower(column_name), 'рожден') OR contains(lower(column_name), 'dob') OR contains(lower(column_name), 'salary') OR contains(lower(column_name), 'зарплат') OR contains(lower(column_name), 'доход') OR contains(lower(column_name), 'income') OR contains(lower(column_name), 'balance') OR contains(lower(column_name), 'баланс') OR contains(lower(column_name), 'sum') OR contains(lower(column_name), 'сумма') OR contains(lower(column_name), 'amount')) AS flagged_python
FROM cols
