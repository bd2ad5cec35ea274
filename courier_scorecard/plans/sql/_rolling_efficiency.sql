-- needs: _cohort_days
WITH runs AS (
  SELECT CAST(t AS DATE) AS run_date, unnest(['bb_only', 'baseline']) AS cohort
  FROM generate_series(DATE '2025-03-31', DATE '2025-05-01', INTERVAL 1 DAY) g(t))
SELECT r.run_date, r.cohort, CAST(sum(c.total_orders) AS BIGINT) AS total_orders,
       CAST(sum(c.weight) AS DOUBLE) AS total_attendance,
       CAST(round(CAST(sum(c.total_orders) AS DECIMAL(18, 0))
                  / nullif(CAST(sum(c.weight) AS DECIMAL(18, 1)), 0), 4) AS DOUBLE) AS eff
FROM runs r
LEFT JOIN _cohort_days c ON c.cohort = r.cohort AND c.date BETWEEN r.run_date - 30 AND r.run_date - 1
GROUP BY 1, 2
