-- needs: delivery_credit
SELECT rider_id, date, sum(credit) AS delivery_sla,
       count(*) FILTER (WHERE credit IN (0.75, 1.0)) AS on_time_orders,
       count(*) FILTER (WHERE credit = 0.5) AS ecom_credited,
       count(*) FILTER (WHERE credit = 0) AS uncredited
FROM delivery_credit GROUP BY 1, 2
