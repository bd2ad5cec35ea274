-- needs: current_deliveries
SELECT d.rider_id, CAST(d.scheduled_time AS DATE) AS date, count(*) AS total_orders,
       count(*) FILTER (WHERE s.chain_id = 85) AS bb_orders,
       count(*) FILTER (WHERE d.source = 9 OR contains(lower(s.outlet_name), 'reverse')) AS ecom_orders
FROM current_deliveries d JOIN sellers s ON s.seller_id = d.seller_id
WHERE d.rider_id IS NOT NULL
GROUP BY 1, 2
