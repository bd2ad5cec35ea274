-- needs: _rolling_efficiency
WITH e AS (
  SELECT run_date,
         max(total_orders) FILTER (WHERE cohort = 'bb_only') AS bb_total_orders,
         max(total_attendance) FILTER (WHERE cohort = 'bb_only') AS bb_total_attendance,
         max(eff) FILTER (WHERE cohort = 'bb_only') AS bb_eff,
         max(total_orders) FILTER (WHERE cohort = 'baseline') AS baseline_total_orders,
         max(total_attendance) FILTER (WHERE cohort = 'baseline') AS baseline_total_attendance,
         max(eff) FILTER (WHERE cohort = 'baseline') AS baseline_eff
  FROM _rolling_efficiency GROUP BY 1)
SELECT run_date, bb_total_orders, bb_total_attendance, bb_eff, baseline_total_orders,
       baseline_total_attendance, baseline_eff,
       coalesce(CAST(round(baseline_eff / nullif(bb_eff, 0), 2) AS DOUBLE), 0.75) AS bb_weight,
       (bb_eff IS NULL OR baseline_eff IS NULL OR bb_eff = 0) AS fallback
FROM e
