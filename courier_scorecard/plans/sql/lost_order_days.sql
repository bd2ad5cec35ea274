-- needs: delivery_summary, attendance_summary
SELECT d.rider_id, d.date, d.cluster_id, a.cluster_id AS home_cluster_id,
       CASE WHEN a.rider_id IS NULL THEN 'no_attendance' ELSE 'cluster_mismatch' END AS reason,
       d.order_completed, d.n_order_count
FROM delivery_summary d
LEFT JOIN attendance_summary a ON a.rider_id = d.rider_id AND a.date = d.date
WHERE a.rider_id IS NULL OR a.cluster_id <> d.cluster_id
