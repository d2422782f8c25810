-- Header, sort column and the 100 newest masked rows of every lender table as text rows.
SELECT 'kontract' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'k_id|k_kontract_no|k_from_c_id|k_from_kf_id|k_from_pr_id|k_pr_code|db_id|k_date_open|k_amount|k_stopped_perc_ol_id|k_is_restruct|k_insurance_due' AS row_text
UNION ALL SELECT 'kontract', 'SORTBY', 2, 'k_date_open'
UNION ALL SELECT * FROM (SELECT 'kontract', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "k_date_open" AS s, "k_id" AS f, COALESCE(CAST("k_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("k_kontract_no", 1, 300), '<NULL>') || '|' || COALESCE(CAST("k_from_c_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("k_from_kf_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("k_from_pr_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("k_pr_code", 1, 300), '<NULL>') || '|' || COALESCE(CAST("db_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(strftime("k_date_open", '%Y-%m-%d %H:%M:%S.%f'), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(CAST("k_stopped_perc_ol_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("k_is_restruct" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("k_insurance_due" AS VARCHAR), '<NULL>') AS row_text FROM kontract
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'kontstate' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'ks_id|ks_from_k_id|ks_state|ks_date_begin|ks_date_end|ks_ol_is_delete' AS row_text
UNION ALL SELECT 'kontstate', 'SORTBY', 2, 'ks_date_begin'
UNION ALL SELECT * FROM (SELECT 'kontstate', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "ks_date_begin" AS s, "ks_id" AS f, COALESCE(CAST("ks_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("ks_from_k_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("ks_state" AS VARCHAR), '<NULL>') || '|' || COALESCE(strftime("ks_date_begin", '%Y-%m-%d %H:%M:%S.%f'), '<NULL>') || '|' || COALESCE(strftime("ks_date_end", '%Y-%m-%d'), '<NULL>') || '|' || COALESCE(CAST("ks_ol_is_delete" AS VARCHAR), '<NULL>') AS row_text FROM kontstate
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'knclient' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'kc_id|kc_from_k_id|kc_from_c_id|kc_amount_approved' AS row_text
UNION ALL SELECT 'knclient', 'SORTBY', 2, 'kc_id'
UNION ALL SELECT * FROM (SELECT 'knclient', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "kc_id" AS s, "kc_id" AS f, COALESCE(CAST("kc_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kc_from_k_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kc_from_c_id" AS VARCHAR), '<NULL>') || '|' || '*** MASKED ***' AS row_text FROM knclient
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'knaktlist' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'kal_id|kal_from_kf_id|kal_new_reg_id|kal_new_kf_name|kal_new_kf_officer|kal_date|kal_date_end|is_delete' AS row_text
UNION ALL SELECT 'knaktlist', 'SORTBY', 2, 'kal_date'
UNION ALL SELECT * FROM (SELECT 'knaktlist', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "kal_date" AS s, "kal_id" AS f, COALESCE(CAST("kal_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kal_from_kf_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kal_new_reg_id" AS VARCHAR), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(CAST("kal_new_kf_officer" AS VARCHAR), '<NULL>') || '|' || COALESCE(strftime("kal_date", '%Y-%m-%d'), '<NULL>') || '|' || COALESCE(strftime("kal_date_end", '%Y-%m-%d'), '<NULL>') || '|' || COALESCE(CAST("is_delete" AS VARCHAR), '<NULL>') AS row_text FROM knaktlist
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'debt_lines' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'k_id|mode|line_no|sh_date|zad_os|zad_perc|sh_calc_perc|sh_calc_fine|zad_kommis' AS row_text
UNION ALL SELECT 'debt_lines', 'SORTBY', 2, 'sh_date'
UNION ALL SELECT * FROM (SELECT 'debt_lines', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "sh_date" AS s, "k_id" AS f, COALESCE(CAST("k_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("mode" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("line_no" AS VARCHAR), '<NULL>') || '|' || COALESCE(strftime("sh_date", '%Y-%m-%d'), '<NULL>') || '|' || COALESCE(CAST("zad_os" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("zad_perc" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("sh_calc_perc" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("sh_calc_fine" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("zad_kommis" AS VARCHAR), '<NULL>') AS row_text FROM debt_lines
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'kn_operbook' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'kob_id|kob_from_ol_id|kob_ol_date|kob_ol_is_active|kob_acc_dt|kob_acc_kt|kob_detail_id|kob_summa|kob_summa_val|kob_summa_tax_dt|kob_summa_tax_kt|kob_insert_ts' AS row_text
UNION ALL SELECT 'kn_operbook', 'SORTBY', 2, 'kob_ol_date'
UNION ALL SELECT * FROM (SELECT 'kn_operbook', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "kob_ol_date" AS s, "kob_id" AS f, COALESCE(CAST("kob_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kob_from_ol_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(strftime("kob_ol_date", '%Y-%m-%d'), '<NULL>') || '|' || COALESCE(CAST("kob_ol_is_active" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kob_acc_dt" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kob_acc_kt" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("kob_detail_id" AS VARCHAR), '<NULL>') || '|' || '*** MASKED ***' || '|' || '*** MASKED ***' || '|' || '*** MASKED ***' || '|' || '*** MASKED ***' || '|' || COALESCE(strftime("kob_insert_ts", '%Y-%m-%d %H:%M:%S.%f'), '<NULL>') AS row_text FROM kn_operbook
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'ref_account' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'acc_id|acc_code|acc_name|acc_from_sab_id|acc_from_reg_id|acc_object_kind|acc_object_id' AS row_text
UNION ALL SELECT 'ref_account', 'SORTBY', 2, 'acc_id'
UNION ALL SELECT * FROM (SELECT 'ref_account', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "acc_id" AS s, "acc_id" AS f, COALESCE(CAST("acc_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("acc_code", 1, 300), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(CAST("acc_from_sab_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("acc_from_reg_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("acc_object_kind" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("acc_object_id" AS VARCHAR), '<NULL>') AS row_text FROM ref_account
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'sys_accbalance' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'sab_id|sab_full_code|sab_name|sab_export_1c|sab_tax_kind' AS row_text
UNION ALL SELECT 'sys_accbalance', 'SORTBY', 2, 'sab_id'
UNION ALL SELECT * FROM (SELECT 'sys_accbalance', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "sab_id" AS s, "sab_id" AS f, COALESCE(CAST("sab_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("sab_full_code", 1, 300), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(CAST("sab_export_1c" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("sab_tax_kind" AS VARCHAR), '<NULL>') AS row_text FROM sys_accbalance
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'extsysmain' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'esm_id|esm_trans_id|esm_action|esm_status|esm_project|esm_from_k_id|esm_amount|esm_date|esm_full_source' AS row_text
UNION ALL SELECT 'extsysmain', 'SORTBY', 2, 'esm_date'
UNION ALL SELECT * FROM (SELECT 'extsysmain', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "esm_date" AS s, "esm_id" AS f, COALESCE(CAST("esm_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("esm_trans_id", 1, 300), '<NULL>') || '|' || COALESCE(substr("esm_action", 1, 300), '<NULL>') || '|' || COALESCE(CAST("esm_status" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("esm_project", 1, 300), '<NULL>') || '|' || COALESCE(CAST("esm_from_k_id" AS VARCHAR), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(strftime("esm_date", '%Y-%m-%d %H:%M:%S.%f'), '<NULL>') || '|' || COALESCE(substr("esm_full_source", 1, 300), '<NULL>') AS row_text FROM extsysmain
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'operlist' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'ol_id|ol_parent_id|ol_from_esm_id|ol_from_k_id|ol_date|ol_oper_type|ol_oper_subtype|is_delete|ol_memo' AS row_text
UNION ALL SELECT 'operlist', 'SORTBY', 2, 'ol_date'
UNION ALL SELECT * FROM (SELECT 'operlist', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "ol_date" AS s, "ol_id" AS f, COALESCE(CAST("ol_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("ol_parent_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("ol_from_esm_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("ol_from_k_id" AS VARCHAR), '<NULL>') || '|' || COALESCE(strftime("ol_date", '%Y-%m-%d'), '<NULL>') || '|' || COALESCE(CAST("ol_oper_type" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("ol_oper_subtype" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("is_delete" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("ol_memo", 1, 300), '<NULL>') AS row_text FROM operlist
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'contdata_log' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'lsn|op|ts|before|after' AS row_text
UNION ALL SELECT 'contdata_log', 'SORTBY', 2, 'ts'
UNION ALL SELECT * FROM (SELECT 'contdata_log', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "ts" AS s, "lsn" AS f, COALESCE(CAST("lsn" AS VARCHAR), '<NULL>') || '|' || COALESCE(substr("op", 1, 300), '<NULL>') || '|' || COALESCE(strftime("ts", '%Y-%m-%d %H:%M:%S.%f'), '<NULL>') || '|' || CASE WHEN "before" IS NULL THEN '<NULL>' ELSE '<STRUCT>' END || '|' || CASE WHEN "after" IS NULL THEN '<NULL>' ELSE '<STRUCT>' END AS row_text FROM contdata_log
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
UNION ALL
SELECT 'routine_sources' AS table_name, 'HEADER' AS row_type, 1 AS seq, 'catalog_id|routine_name|routine_kind|relation_name|routine_source|system_flag|param_count' AS row_text
UNION ALL SELECT 'routine_sources', 'SORTBY', 2, 'catalog_id'
UNION ALL SELECT * FROM (SELECT 'routine_sources', 'DATA', CAST(2 + ROW_NUMBER() OVER (ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text) AS INTEGER), row_text
  FROM (SELECT "catalog_id" AS s, "catalog_id" AS f, COALESCE(substr("catalog_id", 1, 300), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(substr("routine_kind", 1, 300), '<NULL>') || '|' || '*** MASKED ***' || '|' || COALESCE(substr("routine_source", 1, 300), '<NULL>') || '|' || COALESCE(CAST("system_flag" AS VARCHAR), '<NULL>') || '|' || COALESCE(CAST("param_count" AS VARCHAR), '<NULL>') AS row_text FROM routine_sources
        ORDER BY s DESC NULLS LAST, f ASC NULLS LAST, row_text LIMIT 100))
