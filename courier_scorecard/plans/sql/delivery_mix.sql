-- needs: delivery_credit
SELECT rider_id, date, count(*) AS order_completed,
       count(*) FILTER (WHERE is_ecom) AS ecom_orders, count(*) FILTER (WHERE is_bb) AS bb_orders,
       count(*) FILTER (WHERE is_pharmacy) AS pharmacy_orders,
       count(*) FILTER (WHERE NOT (is_ecom OR is_bb OR is_pharmacy)) AS other_orders,
       sum(weight) AS n_order_count
FROM delivery_credit GROUP BY 1, 2
