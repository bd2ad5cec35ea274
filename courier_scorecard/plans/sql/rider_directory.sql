-- Every rider with profile attributes.
SELECT r.rider_id, p.first_name || ' ' || p.last_name AS rider_name, p.city, p.role, p.shift_type,
       r.cluster_id, r.status
FROM riders r LEFT JOIN rider_profiles p ON p.profile_id = r.profile_id
