-- Next plain-schedule instalment on or after 2026-06-30 and the amount the
-- next-instalment branch recommends.
WITH nx AS (
  SELECT k.k_id, k.db_id, k.k_is_restruct,
    (SELECT l.sh_date FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 0
       AND l.sh_date >= DATE '2026-06-30' ORDER BY l.sh_date, l.line_no LIMIT 1) AS next_date,
    (SELECT l.zad_os + l.zad_perc + CASE WHEN k.db_id = 41701 THEN ROUND(l.zad_perc * 0.02, 0) ELSE 0 END
       FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 0
       AND l.sh_date >= DATE '2026-06-30' ORDER BY l.sh_date, l.line_no LIMIT 1) AS next_amount
  FROM kontract k)
SELECT k_id, next_date, CAST(next_amount AS DECIMAL(18,2)) AS next_amount,
  CAST(COALESCE(CASE WHEN db_id IN (39801, 41701) AND next_date >= DATE '2026-07-20'
        AND NOT (db_id = 39801 AND k_is_restruct IS NOT DISTINCT FROM 1) THEN 0
      ELSE next_amount END, 0) AS DECIMAL(18,2)) AS amount
FROM nx
