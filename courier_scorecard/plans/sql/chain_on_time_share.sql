-- needs: delivery_credit, eligible_deliveries
WITH x AS (SELECT c.*, e.chain_id FROM delivery_credit c JOIN eligible_deliveries e ON e.order_id = c.order_id),
g AS (
  SELECT chain_id, date, count(*) AS orders, count(*) FILTER (WHERE is_ecom) AS ecom,
         count(*) FILTER (WHERE credit IN (0.75, 1.0)) AS on_time,
         count(*) FILTER (WHERE minutes IS NULL) AS undelivered
  FROM x GROUP BY 1, 2)
SELECT chain_id, date, orders, ecom, on_time, undelivered,
       on_time::DOUBLE / nullif(orders - ecom, 0)::DOUBLE AS on_time_share
FROM g
