-- needs: latest_rating
SELECT rider_id, cluster_id, substring(city, 1, 5) AS city, date, attendance_status,
       CAST(round(total_hours) AS BIGINT) AS total_hours,
       least(greatest(order_per_hour, -999.99), 999.99) AS order_per_hour,
       CAST(round(n_order_count) AS BIGINT) AS n_order_count,
       ecom_orders, bb_orders, pharmacy_orders, other_orders,
       least(greatest(delivery_sla, -999.99), 999.99) AS delivery_sla,
       least(greatest(percent_delivery_sla, -999.99), 999.99) AS percent_delivery_sla,
       tickets_count, least(greatest(score, -999.99), 999.99) AS score, days_counted,
       least(greatest(weighted_score, -999.99), 999.99) AS weighted_score,
       least(greatest(rating, -999.99), 999.99) AS rating
FROM latest_rating
