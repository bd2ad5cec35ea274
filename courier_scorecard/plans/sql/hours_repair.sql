-- needs: current_attendance
SELECT a.rider_id, a.attendance_date, a.total_working_hours, p.shift_type,
       CASE WHEN a.total_working_hours < 4 OR a.total_working_hours > 13
            THEN CASE p.shift_type WHEN 0 THEN 4.0 WHEN 2 THEN 11.0 ELSE 9.0 END
            ELSE a.total_working_hours END::DOUBLE AS total_hours,
       coalesce(a.total_working_hours < 4 OR a.total_working_hours > 13, false) AS repaired
FROM current_attendance a
LEFT JOIN riders r ON r.rider_id = a.rider_id
LEFT JOIN rider_profiles p ON p.profile_id = r.profile_id
