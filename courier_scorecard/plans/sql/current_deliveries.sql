-- Latest version of every order.
SELECT order_id, rider_id, seller_id, cluster_id, source, status, scheduled_time, delivered_time, updated_at
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
