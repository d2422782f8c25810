-- Recommended payment of every contract on 2026-06-30 (today 2026-07-15, insurance on).
WITH c AS (
  SELECT k.k_id, k.db_id, k.k_is_restruct, k.k_pr_code, k.k_insurance_due,
    (SELECT MIN(l.sh_date) FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1) AS first_date,
    (SELECT COUNT(*) FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1) AS n_lines,
    (SELECT COUNT(*) FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1 AND l.sh_date IS NULL) AS n_undated,
    EXISTS (SELECT 1 FROM operlist o WHERE o.ol_id = k.k_stopped_perc_ol_id
            AND o.is_delete = 0 AND o.ol_date <= DATE '2026-06-30') AS terminated,
    COALESCE((SELECT SUM(l.zad_os
        + CASE WHEN l.sh_date IS NULL OR l.sh_date <= DATE '2026-06-30' THEN l.sh_calc_perc ELSE l.zad_perc END
        + l.sh_calc_fine + l.zad_kommis)
      FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1
        AND (l.sh_date IS NULL OR l.sh_date <= DATE '2026-07-09')), 0) AS amount_9,
    COALESCE((SELECT SUM(l.zad_os
        + CASE WHEN l.sh_date IS NULL OR l.sh_date <= DATE '2026-06-30' THEN l.sh_calc_perc ELSE l.zad_perc END
        + l.sh_calc_fine + l.zad_kommis
        + CASE WHEN k.db_id = 41701 THEN ROUND(l.zad_perc * 0.02, 0) ELSE 0 END)
      FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1
        AND (l.sh_date IS NULL OR l.sh_date <= DATE '2026-07-20')), 0) AS amount_20,
    COALESCE((SELECT SUM(l.zad_os + l.sh_calc_perc + l.sh_calc_fine + l.zad_kommis)
      FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1), 0) AS whole_debt,
    COALESCE((SELECT SUM(l.zad_os + l.sh_calc_perc + l.zad_kommis) FROM debt_lines l
      WHERE l.k_id = k.k_id AND l.mode = 1
        AND (l.sh_date IS NULL OR l.sh_date < DATE '2026-06-30')), 0) AS body,
    COALESCE((SELECT SUM(l.sh_calc_fine) FROM debt_lines l
      WHERE l.k_id = k.k_id AND l.mode = 1
        AND (l.sh_date IS NULL OR l.sh_date < DATE '2026-06-30')), 0) AS fine,
    (SELECT l.sh_date FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1
       AND l.sh_date >= DATE '2026-06-30' ORDER BY l.sh_date, l.line_no LIMIT 1) AS arr_next_date,
    COALESCE((SELECT l.zad_os + l.zad_perc + l.sh_calc_fine + l.zad_kommis FROM debt_lines l
       WHERE l.k_id = k.k_id AND l.mode = 1 AND l.sh_date >= DATE '2026-06-30'
       ORDER BY l.sh_date, l.line_no LIMIT 1), 0) AS arr_next_sum,
    (SELECT l.sh_date FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 0
       AND l.sh_date >= DATE '2026-06-30' ORDER BY l.sh_date, l.line_no LIMIT 1) AS next_date,
    (SELECT l.zad_os + l.zad_perc + CASE WHEN k.db_id = 41701 THEN ROUND(l.zad_perc * 0.02, 0) ELSE 0 END
       FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 0
       AND l.sh_date >= DATE '2026-06-30' ORDER BY l.sh_date, l.line_no LIMIT 1) AS next_amount,
    CASE WHEN k.db_id = 41701
        AND lower(k.k_pr_code) LIKE '%.ipf.%' AND lower(k.k_pr_code) NOT LIKE '%.ignore_insurance.%'
        AND EXISTS (SELECT 1 FROM kontstate s WHERE s.ks_from_k_id = k.k_id AND s.ks_ol_is_delete = 0
                    AND s.ks_state = 1 AND s.ks_date_begin <= TIMESTAMP '2026-07-15 00:00:00'
                    AND DATE '2026-07-15' <= s.ks_date_end)
        AND k.k_insurance_due > 0
       THEN k.k_insurance_due ELSE 0 END AS insurance_amount
  FROM kontract k),
b AS (
  SELECT *,
    db_id IN (39801, 41701) AS kzkg,
    (first_date IS NULL OR first_date < DATE '2026-06-30') AS overdue_kzkg,
    (n_lines = 0 OR n_undated > 0 OR first_date < DATE '2026-06-30') AS overdue,
    COALESCE(CASE WHEN db_id IN (39801, 41701) AND next_date >= DATE '2026-07-20'
        AND NOT (db_id = 39801 AND k_is_restruct IS NOT DISTINCT FROM 1) THEN 0
      ELSE next_amount END, 0) AS next_pay,
    CASE WHEN body > 0 THEN body + fine
           + CASE WHEN arr_next_date IS NOT NULL AND arr_next_date - DATE '2026-06-30' <= 10
                  THEN arr_next_sum ELSE 0 END
         ELSE fine + arr_next_sum END AS arrears
  FROM c)
SELECT k_id, db_id,
  CASE WHEN kzkg AND overdue_kzkg THEN 'horizon20' WHEN kzkg THEN 'next_kzkg'
       WHEN terminated THEN 'terminated' WHEN db_id = 81001 AND overdue THEN 'arrears'
       WHEN overdue THEN 'horizon9' ELSE 'next' END AS branch,
  CAST(CASE WHEN kzkg AND overdue_kzkg THEN amount_20 WHEN kzkg THEN next_pay
       WHEN terminated THEN whole_debt WHEN db_id = 81001 AND overdue THEN arrears
       WHEN overdue THEN amount_9 ELSE next_pay END + insurance_amount AS DECIMAL(18,2)) AS recom_pay_sum
FROM b
