-- The time limit that applies to each seller's orders.
WITH sla AS (SELECT DISTINCT chain_id, delivered_sla FROM chain_slas)
SELECT s.seller_id, s.chain_id, sla.delivered_sla AS chain_sla, coalesce(sla.delivered_sla, 60) AS sla_minutes,
       coalesce(s.chain_id = 85 AND sla.delivered_sla IS NOT NULL, false) AS own_bb_limit
FROM sellers s LEFT JOIN sla ON sla.chain_id = s.chain_id
