-- Sellers whose orders never count.
SELECT seller_id, chain_id, outlet_name,
       CASE WHEN outlet_name IS NULL THEN 'no_name' ELSE 'test' END AS reason
FROM sellers
WHERE outlet_name IS NULL OR contains(lower(outlet_name), 'test')
