-- Source rows recorded at or after the run of their day.
WITH d AS (SELECT DISTINCT * FROM deliveries), a AS (SELECT DISTINCT * FROM attendance),
t AS (SELECT DISTINCT * FROM tickets),
late AS (
  SELECT 'deliveries' AS table_name, CAST(scheduled_time AS DATE) AS date, rider_id, updated_at AS rec FROM d
  WHERE updated_at >= CAST(CAST(scheduled_time AS DATE) + 1 AS TIMESTAMP)
  UNION ALL
  SELECT 'attendance', attendance_date, rider_id, marked_at FROM a
  WHERE marked_at >= CAST(attendance_date + 1 AS TIMESTAMP)
  UNION ALL
  SELECT 'tickets', CAST(date_raised AS DATE), rider_id, logged_at FROM t
  WHERE logged_at >= CAST(CAST(date_raised AS DATE) + 1 AS TIMESTAMP))
SELECT table_name, date, rider_id, count(*) AS late_rows, min(rec) AS first_recorded
FROM late
GROUP BY 1, 2, 3
