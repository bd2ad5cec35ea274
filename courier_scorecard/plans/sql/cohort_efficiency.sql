-- needs: _rolling_efficiency
SELECT cohort, total_orders, total_attendance, eff FROM _rolling_efficiency WHERE run_date = DATE '2025-03-31'
