-- Active contracts at every month end by country database, with those that became active or stopped.
WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end, last_day(CAST(m - INTERVAL 1 MONTH AS DATE)) AS before
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS t(m)
), days AS (
  SELECT month_end AS d FROM months UNION SELECT before FROM months
), state AS (
  SELECT d, ks_from_k_id AS k_id, ks_state
  FROM days JOIN kontstate ON ks_ol_is_delete = 0 AND d BETWEEN CAST(ks_date_begin AS DATE) AND ks_date_end
  QUALIFY row_number() OVER (PARTITION BY d, ks_from_k_id ORDER BY ks_date_begin DESC, ks_id DESC) = 1
), active AS (
  SELECT d, k_id, db_id, k_amount FROM state JOIN kontract USING (k_id) WHERE ks_state = 1
), here AS (
  SELECT a.d AS month_end, a.db_id, count(*) AS n, sum(a.k_amount) AS amount, count(*) FILTER (b.k_id IS NULL) AS came
  FROM months JOIN active a ON a.d = month_end LEFT JOIN active b ON b.d = before AND b.k_id = a.k_id
  GROUP BY 1, 2
), gone AS (
  SELECT month_end, b.db_id, count(*) AS n
  FROM months JOIN active b ON b.d = before LEFT JOIN active a ON a.d = month_end AND a.k_id = b.k_id
  WHERE a.k_id IS NULL GROUP BY 1, 2
)
SELECT month_end, db_id, coalesce(here.n, 0) AS active_contracts, coalesce(amount, 0) AS active_amount,
       coalesce(came, 0) AS became_active, coalesce(gone.n, 0) AS stopped
FROM months CROSS JOIN (SELECT DISTINCT db_id FROM kontract)
LEFT JOIN here USING (month_end, db_id) LEFT JOIN gone USING (month_end, db_id)
