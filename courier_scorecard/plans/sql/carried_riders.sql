-- needs: attendance_summary
WITH stored AS (
  SELECT rider_id, date FROM attendance_summary
  UNION SELECT rider_id, date FROM rating_state WHERE date = DATE '2025-02-28')
SELECT s.rider_id, s.date + 1 AS run_day, s.date
FROM stored s
WHERE s.date + 1 BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
  AND NOT EXISTS (SELECT 1 FROM attendance_summary a WHERE a.rider_id = s.rider_id AND a.date = s.date + 1)
