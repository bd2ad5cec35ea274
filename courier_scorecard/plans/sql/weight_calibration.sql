-- needs: rolling_calibration
SELECT * FROM rolling_calibration WHERE run_date = DATE '2025-03-31'
