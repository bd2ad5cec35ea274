-- needs: current_attendance, eligible_riders, rider_directory, ticket_counts
SELECT a.rider_id, a.attendance_date AS date, d.rider_name, e.cluster_id, e.cluster_name, d.city, d.role,
       a.status AS attendance_status,
       CASE WHEN a.total_working_hours < 4 OR a.total_working_hours > 13
            THEN CASE d.shift_type WHEN 0 THEN 4.0 WHEN 2 THEN 11.0 ELSE 9.0 END
            ELSE a.total_working_hours END::DOUBLE AS total_hours,
       coalesce(t.tickets_count, 0) AS tickets_count, coalesce(t.ticket_points, 0) AS ticket_points
FROM current_attendance a
JOIN eligible_riders e ON e.rider_id = a.rider_id
JOIN rider_directory d ON d.rider_id = a.rider_id
LEFT JOIN ticket_counts t ON t.rider_id = a.rider_id AND t.date = a.attendance_date
