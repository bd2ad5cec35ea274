-- needs: _calibration_mix, attendance_weight
SELECT CASE WHEN m.bb_orders = m.total_orders THEN 'bb_only' ELSE 'baseline' END AS cohort,
       m.date, m.total_orders, w.weight
FROM _calibration_mix m
JOIN attendance_weight w ON w.rider_id = m.rider_id AND w.attendance_date = m.date
WHERE m.bb_orders = m.total_orders OR (m.bb_orders = 0 AND m.ecom_orders = 0)
