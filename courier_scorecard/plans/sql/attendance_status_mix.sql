-- needs: attendance_summary
SELECT cluster_id, date, count(*) AS riders,
       count(*) FILTER (WHERE attendance_status IS NULL OR attendance_status = 0) AS present,
       count(*) FILTER (WHERE attendance_status IN (2, 4)) AS penalised,
       count(*) FILTER (WHERE attendance_status IN (1, 3, 5)) AS excused,
       count(*) FILTER (WHERE attendance_status NOT IN (0, 1, 2, 3, 4, 5)) AS other
FROM attendance_summary GROUP BY 1, 2
