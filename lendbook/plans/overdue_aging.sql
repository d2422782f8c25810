-- Contracts and overdue debt by country database and days-past-due bucket on 2026-06-30.
WITH per AS (
  SELECT k.k_id, k.db_id,
    (SELECT DATE '2026-06-30' - MIN(l.sh_date) FROM debt_lines l
      WHERE l.k_id = k.k_id AND l.mode = 1 AND l.sh_date < DATE '2026-06-30') AS dpd,
    (SELECT SUM(l.zad_os + l.sh_calc_perc + l.sh_calc_fine + l.zad_kommis) FROM debt_lines l
      WHERE l.k_id = k.k_id AND l.mode = 1 AND l.sh_date < DATE '2026-06-30') AS overdue
  FROM kontract k)
SELECT db_id,
  CASE WHEN COALESCE(dpd, 0) = 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
       WHEN dpd <= 90 THEN '61-90' WHEN dpd <= 180 THEN '91-180' ELSE '181+' END AS bucket,
  COUNT(*) AS contracts, CAST(COALESCE(SUM(overdue), 0) AS DECIMAL(28,2)) AS overdue_total
FROM per GROUP BY 1, 2
