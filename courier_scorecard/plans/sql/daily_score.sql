-- needs: attendance_summary, delivery_summary
WITH j AS (
  SELECT a.rider_id, a.date, a.cluster_id, a.city, coalesce(a.attendance_status, 0) AS attendance_status,
         coalesce(a.total_hours, 0.0)::DOUBLE AS total_hours, coalesce(o.n_order_count, 0.0)::DOUBLE AS n,
         coalesce(o.delivery_sla, 0.0)::DOUBLE AS c, coalesce(o.ecom_orders, 0) AS ecom_orders,
         coalesce(o.bb_orders, 0) AS bb_orders, coalesce(o.pharmacy_orders, 0) AS pharmacy_orders,
         coalesce(o.other_orders, 0) AS other_orders, a.tickets_count
  FROM attendance_summary a
  LEFT JOIN delivery_summary o ON o.rider_id = a.rider_id AND o.date = a.date AND o.cluster_id = a.cluster_id),
k AS (
  SELECT *, coalesce(n / nullif(total_hours, 0), 0.0) AS order_per_hour,
         coalesce(c / nullif(n, 0), 0.0) AS percent_delivery_sla,
         CASE WHEN attendance_status = 0 AND n > 0 THEN 10 WHEN attendance_status IN (2, 4) THEN -35 ELSE 0 END
           AS attendance_bonus
  FROM j)
SELECT rider_id, date, cluster_id, city, attendance_status, total_hours, order_per_hour, n AS n_order_count,
       ecom_orders, bb_orders, pharmacy_orders, other_orders, c AS delivery_sla, percent_delivery_sla,
       tickets_count, attendance_bonus,
       (20.0 * order_per_hour + 50.0 * percent_delivery_sla + attendance_bonus) * (1.0 - tickets_count / 10.0) AS score
FROM k
