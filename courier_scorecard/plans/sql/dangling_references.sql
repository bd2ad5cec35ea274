-- NULL and dangling references per referencing column.
SELECT 'deliveries' AS table_name, 'rider_id' AS column_name,
       (SELECT count(*) FROM deliveries WHERE rider_id IS NULL) AS null_refs,
       (SELECT count(*) FROM deliveries WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT rider_id) FROM deliveries WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'deliveries' AS table_name, 'seller_id' AS column_name,
       (SELECT count(*) FROM deliveries WHERE seller_id IS NULL) AS null_refs,
       (SELECT count(*) FROM deliveries WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT seller_id) FROM deliveries WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'deliveries' AS table_name, 'cluster_id' AS column_name,
       (SELECT count(*) FROM deliveries WHERE cluster_id IS NULL) AS null_refs,
       (SELECT count(*) FROM deliveries WHERE cluster_id IS NOT NULL AND cluster_id NOT IN (SELECT cluster_id FROM clusters WHERE cluster_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT cluster_id) FROM deliveries WHERE cluster_id IS NOT NULL AND cluster_id NOT IN (SELECT cluster_id FROM clusters WHERE cluster_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'riders' AS table_name, 'profile_id' AS column_name,
       (SELECT count(*) FROM riders WHERE profile_id IS NULL) AS null_refs,
       (SELECT count(*) FROM riders WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM rider_profiles WHERE profile_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT profile_id) FROM riders WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM rider_profiles WHERE profile_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'riders' AS table_name, 'cluster_id' AS column_name,
       (SELECT count(*) FROM riders WHERE cluster_id IS NULL) AS null_refs,
       (SELECT count(*) FROM riders WHERE cluster_id IS NOT NULL AND cluster_id NOT IN (SELECT cluster_id FROM clusters WHERE cluster_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT cluster_id) FROM riders WHERE cluster_id IS NOT NULL AND cluster_id NOT IN (SELECT cluster_id FROM clusters WHERE cluster_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'attendance' AS table_name, 'rider_id' AS column_name,
       (SELECT count(*) FROM attendance WHERE rider_id IS NULL) AS null_refs,
       (SELECT count(*) FROM attendance WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT rider_id) FROM attendance WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'tickets' AS table_name, 'rider_id' AS column_name,
       (SELECT count(*) FROM tickets WHERE rider_id IS NULL) AS null_refs,
       (SELECT count(*) FROM tickets WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT rider_id) FROM tickets WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'tickets' AS table_name, 'category_id' AS column_name,
       (SELECT count(*) FROM tickets WHERE category_id IS NULL) AS null_refs,
       (SELECT count(*) FROM tickets WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM ticket_categories WHERE category_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT category_id) FROM tickets WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM ticket_categories WHERE category_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'sellers' AS table_name, 'chain_id' AS column_name,
       (SELECT count(*) FROM sellers WHERE chain_id IS NULL) AS null_refs,
       (SELECT count(*) FROM sellers WHERE chain_id IS NOT NULL AND chain_id NOT IN (SELECT chain_id FROM chain_slas WHERE chain_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT chain_id) FROM sellers WHERE chain_id IS NOT NULL AND chain_id NOT IN (SELECT chain_id FROM chain_slas WHERE chain_id IS NOT NULL)) AS dangling_values
UNION ALL
SELECT 'rating_state' AS table_name, 'rider_id' AS column_name,
       (SELECT count(*) FROM rating_state WHERE rider_id IS NULL) AS null_refs,
       (SELECT count(*) FROM rating_state WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling,
       (SELECT count(DISTINCT rider_id) FROM rating_state WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS dangling_values
