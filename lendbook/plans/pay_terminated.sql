-- Whole debt of contracts stopped by an undeleted operation dated on or before 2026-06-30.
SELECT k.k_id,
  CAST(COALESCE((SELECT SUM(l.zad_os + l.sh_calc_perc + l.sh_calc_fine + l.zad_kommis)
     FROM debt_lines l WHERE l.k_id = k.k_id AND l.mode = 1), 0) AS DECIMAL(18,2)) AS amount
FROM kontract k
WHERE EXISTS (SELECT 1 FROM operlist o WHERE o.ol_id = k.k_stopped_perc_ol_id
              AND o.is_delete = 0 AND o.ol_date <= DATE '2026-06-30')
