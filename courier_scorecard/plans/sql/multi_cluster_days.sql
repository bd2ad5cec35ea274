-- needs: eligible_deliveries
WITH g AS (
  SELECT rider_id, date, count(DISTINCT cluster_id) AS n_clusters, arg_min(cluster_id, order_id) AS chosen,
         count(*) AS orders
  FROM eligible_deliveries GROUP BY 1, 2)
SELECT g.rider_id, g.date, g.n_clusters, g.chosen AS chosen_cluster_id, r.cluster_id AS home_cluster_id,
       (SELECT count(*) FROM eligible_deliveries e
        WHERE e.rider_id = g.rider_id AND e.date = g.date AND e.cluster_id <> g.chosen) AS orders_elsewhere,
       g.orders
FROM g LEFT JOIN riders r ON r.rider_id = g.rider_id
WHERE g.n_clusters >= 2
