-- Arrears-view debt lines with days left until each due date, as of 2026-07-15.
SELECT k_id, line_no, sh_date, CAST(sh_date - DATE '2026-07-15' AS INTEGER) AS days_left,
  zad_os, zad_perc, sh_calc_perc, sh_calc_fine, zad_kommis
FROM debt_lines WHERE mode = 1
