-- needs: attendance_summary
WITH stored AS (
  SELECT rider_id, date FROM attendance_summary
  UNION SELECT rider_id, date FROM rating_state WHERE date = DATE '2025-02-28'),
p AS (SELECT rider_id, date, lag(date) OVER (PARTITION BY rider_id ORDER BY date) AS previous_date FROM stored)
SELECT p.rider_id, p.date, p.previous_date, CAST(p.date - p.previous_date - 1 AS INTEGER) AS gap_days
FROM p JOIN attendance_summary a ON a.rider_id = p.rider_id AND a.date = p.date
WHERE p.previous_date < p.date - 1
