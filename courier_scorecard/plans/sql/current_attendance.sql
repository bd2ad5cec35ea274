-- Latest mark of every rider-day.
SELECT rider_id, attendance_date, status, total_working_hours, marked_at
FROM attendance
QUALIFY row_number() OVER (PARTITION BY rider_id, attendance_date ORDER BY marked_at DESC) = 1
