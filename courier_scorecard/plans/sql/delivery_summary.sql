-- needs: delivery_credit, eligible_deliveries, rider_directory
WITH x AS (SELECT c.*, e.cluster_id FROM delivery_credit c JOIN eligible_deliveries e ON e.order_id = c.order_id),
g AS (
  SELECT rider_id, date, arg_min(cluster_id, order_id) AS cluster_id, count(*) AS order_completed,
         count(*) FILTER (WHERE is_ecom) AS ecom_orders, count(*) FILTER (WHERE is_bb) AS bb_orders,
         count(*) FILTER (WHERE is_pharmacy) AS pharmacy_orders,
         count(*) FILTER (WHERE NOT (is_ecom OR is_bb OR is_pharmacy)) AS other_orders,
         sum(weight) AS n_order_count, sum(credit) AS delivery_sla
  FROM x GROUP BY 1, 2)
SELECT g.rider_id, g.date, d.rider_name, g.cluster_id, cl.cluster_name, d.city, d.role, g.order_completed,
       g.ecom_orders, g.bb_orders, g.pharmacy_orders, g.other_orders, g.n_order_count, g.delivery_sla
FROM g
LEFT JOIN clusters cl ON cl.cluster_id = g.cluster_id
LEFT JOIN rider_directory d ON d.rider_id = g.rider_id
