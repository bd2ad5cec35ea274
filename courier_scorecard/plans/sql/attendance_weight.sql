-- needs: current_attendance
SELECT a.rider_id, a.attendance_date, a.status, p.role,
       CASE WHEN a.status = 0 AND upper(rtrim(p.role)) = 'FT' THEN 1.0
            WHEN a.status = 0 AND upper(rtrim(p.role)) = 'PRT' THEN 0.5 ELSE 0.0 END::DOUBLE AS weight
FROM current_attendance a
JOIN riders r ON r.rider_id = a.rider_id
JOIN rider_profiles p ON p.profile_id = r.profile_id
