-- needs: eligible_deliveries
WITH sla AS (SELECT DISTINCT chain_id, delivered_sla FROM chain_slas),
f AS (
  SELECT e.*, sla.delivered_sla AS chain_sla,
         coalesce(e.source = 9 OR contains(lower(e.outlet_name), 'reverse'), false) AS is_ecom,
         coalesce(e.source <> 9 AND NOT contains(lower(e.outlet_name), 'reverse'), false) AS plain,
         coalesce(e.chain_id = 85, false) AS is_bb,
         coalesce(e.chain_id = 1205, false) AS is_pharmacy,
         date_sub('minute', e.scheduled_time, e.delivered_time) AS minutes
  FROM eligible_deliveries e LEFT JOIN sla ON sla.chain_id = e.chain_id)
SELECT order_id, rider_id, date, is_ecom, is_bb, is_pharmacy,
       CASE WHEN NOT (is_ecom OR is_bb OR is_pharmacy) THEN 1.0
            ELSE (CASE WHEN is_ecom THEN 0.5 ELSE 0 END) + (CASE WHEN is_bb THEN 0.75 ELSE 0 END)
               + (CASE WHEN is_pharmacy THEN 1.0 ELSE 0 END) END::DOUBLE AS weight,
       minutes, chain_sla, coalesce(chain_sla, 60) AS sla_minutes,
       CASE WHEN plain AND is_bb AND minutes <= chain_sla THEN 0.75
            WHEN plain AND minutes <= coalesce(chain_sla, 60) THEN 1.0
            WHEN is_ecom THEN 0.5 ELSE 0 END::DOUBLE AS credit
FROM f
