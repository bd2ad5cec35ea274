-- needs: daily_score
SELECT rider_id, cluster_id, city, date, attendance_status,
       round_even(total_hours * 10, 0) / 10 AS total_hours,
       round_even(order_per_hour * 10, 0) / 10 AS order_per_hour,
       round_even(n_order_count * 10, 0) / 10 AS n_order_count,
       ecom_orders, bb_orders, pharmacy_orders, other_orders,
       round_even(delivery_sla * 10, 0) / 10 AS delivery_sla,
       round_even(percent_delivery_sla * 10, 0) / 10 AS percent_delivery_sla,
       tickets_count, round_even(score * 10, 0) / 10 AS score, 0 AS days_counted,
       round_even(score * 10, 0) / 10 AS weighted_score,
       round_even(5.0 * (((CASE WHEN score > 180 THEN 180.0 ELSE score END) + 35.0) / 215.0) * 10, 0) / 10 AS rating
FROM daily_score
