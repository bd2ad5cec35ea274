-- Riders whose days are rated.
SELECT r.rider_id, r.profile_id, r.cluster_id, c.cluster_name,
       EXISTS (SELECT 1 FROM rider_profiles p WHERE p.profile_id = r.profile_id) AS has_profile
FROM riders r
JOIN clusters c ON c.cluster_id = r.cluster_id
WHERE r.status = 1 AND r.rider_id <> 1 AND r.cluster_id NOT IN (1, 19)
  AND c.cluster_name IS NOT NULL
  AND NOT contains(lower(c.cluster_name), 'test') AND NOT contains(lower(c.cluster_name), 'hub')
  AND NOT contains(lower(c.cluster_name), 'helper') AND NOT contains(lower(c.cluster_name), 'snapdeal')
