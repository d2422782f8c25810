-- Russian arrears rule on 2026-06-30: overdue body and fine, plus the next line when near.
WITH a AS (
  SELECT k.k_id,
    CAST(COALESCE((SELECT SUM(l.zad_os + l.sh_calc_perc + l.zad_kommis) FROM debt_lines l
       WHERE l.k_id = k.k_id AND l.mode = 1
         AND (l.sh_date IS NULL OR l.sh_date < DATE '2026-06-30')), 0) AS DECIMAL(18,2)) AS body,
    CAST(COALESCE((SELECT SUM(l.sh_calc_fine) FROM debt_lines l
       WHERE l.k_id = k.k_id AND l.mode = 1
         AND (l.sh_date IS NULL OR l.sh_date < DATE '2026-06-30')), 0) AS DECIMAL(18,2)) AS fine,
    (SELECT l.sh_date FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1
       AND l.sh_date >= DATE '2026-06-30' ORDER BY l.sh_date, l.line_no LIMIT 1) AS next_date,
    CAST(COALESCE((SELECT l.zad_os + l.zad_perc + l.sh_calc_fine + l.zad_kommis FROM debt_lines l
       WHERE l.k_id = k.k_id AND l.mode = 1 AND l.sh_date >= DATE '2026-06-30'
       ORDER BY l.sh_date, l.line_no LIMIT 1), 0) AS DECIMAL(18,2)) AS next_sum
  FROM kontract k)
SELECT k_id, body, fine, next_date, next_sum,
  CAST(CASE WHEN body > 0 THEN body + fine
              + CASE WHEN next_date IS NOT NULL AND next_date - DATE '2026-06-30' <= 10 THEN next_sum ELSE 0 END
            ELSE fine + next_sum END AS DECIMAL(18,2)) AS amount
FROM a
