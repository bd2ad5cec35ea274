-- needs: current_deliveries
SELECT o.order_id, o.rider_id, CAST(o.scheduled_time AS DATE) AS date, o.cluster_id, o.seller_id,
       s.chain_id, s.outlet_name, o.source, o.scheduled_time, o.delivered_time
FROM current_deliveries o
JOIN riders r ON r.rider_id = o.rider_id
JOIN sellers s ON s.seller_id = o.seller_id
JOIN clusters c ON c.cluster_id = o.cluster_id
WHERE r.status = 1 AND r.rider_id <> 1 AND (o.status < 6 OR o.status = 8)
  AND o.cluster_id NOT IN (1, 19)
  AND c.cluster_name IS NOT NULL
  AND NOT contains(lower(c.cluster_name), 'test') AND NOT contains(lower(c.cluster_name), 'hub')
  AND NOT contains(lower(c.cluster_name), 'helper') AND NOT contains(lower(c.cluster_name), 'snapdeal')
  AND s.outlet_name IS NOT NULL AND NOT contains(lower(s.outlet_name), 'test')
