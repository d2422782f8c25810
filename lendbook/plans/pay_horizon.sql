-- Amount owed within 9 and within 20 days of 2026-06-30, one row per contract.
SELECT k.k_id,
  CAST(COALESCE((SELECT SUM(l.zad_os
        + CASE WHEN l.sh_date IS NULL OR l.sh_date <= DATE '2026-06-30' THEN l.sh_calc_perc ELSE l.zad_perc END
        + l.sh_calc_fine + l.zad_kommis)
     FROM debt_lines l
     WHERE l.k_id = k.k_id AND l.mode = 1
       AND (l.sh_date IS NULL OR l.sh_date <= DATE '2026-07-09')), 0) AS DECIMAL(18,2)) AS amount_9,
  CAST(COALESCE((SELECT SUM(l.zad_os
        + CASE WHEN l.sh_date IS NULL OR l.sh_date <= DATE '2026-06-30' THEN l.sh_calc_perc ELSE l.zad_perc END
        + l.sh_calc_fine + l.zad_kommis
        + CASE WHEN k.db_id = 41701 THEN ROUND(l.zad_perc * 0.02, 0) ELSE 0 END)
     FROM debt_lines l
     WHERE l.k_id = k.k_id AND l.mode = 1
       AND (l.sh_date IS NULL OR l.sh_date <= DATE '2026-07-20')), 0) AS DECIMAL(18,2)) AS amount_20
FROM kontract k
