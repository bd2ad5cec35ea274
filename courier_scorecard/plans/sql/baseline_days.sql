-- needs: _calibration_mix
SELECT rider_id, date, total_orders FROM _calibration_mix
WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-30' AND bb_orders = 0 AND ecom_orders = 0
