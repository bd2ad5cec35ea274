-- Repeated and missing keys per source table.
SELECT 'clusters' AS table_name, 'cluster_id' AS key_columns, (SELECT count(*) FROM clusters) AS rows,
       (SELECT count(*) FROM clusters WHERE cluster_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT cluster_id FROM clusters WHERE cluster_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT cluster_id FROM clusters WHERE cluster_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM clusters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clusters)) AS identical_repeats
UNION ALL
SELECT 'chain_slas' AS table_name, 'chain_id' AS key_columns, (SELECT count(*) FROM chain_slas) AS rows,
       (SELECT count(*) FROM chain_slas WHERE chain_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT chain_id FROM chain_slas WHERE chain_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT chain_id FROM chain_slas WHERE chain_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM chain_slas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chain_slas)) AS identical_repeats
UNION ALL
SELECT 'ticket_categories' AS table_name, 'category_id' AS key_columns, (SELECT count(*) FROM ticket_categories) AS rows,
       (SELECT count(*) FROM ticket_categories WHERE category_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT category_id FROM ticket_categories WHERE category_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT category_id FROM ticket_categories WHERE category_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM ticket_categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_categories)) AS identical_repeats
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, (SELECT count(*) FROM sellers) AS rows,
       (SELECT count(*) FROM sellers WHERE seller_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS identical_repeats
UNION ALL
SELECT 'riders' AS table_name, 'rider_id' AS key_columns, (SELECT count(*) FROM riders) AS rows,
       (SELECT count(*) FROM riders WHERE rider_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT rider_id FROM riders WHERE rider_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM riders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM riders)) AS identical_repeats
UNION ALL
SELECT 'rider_profiles' AS table_name, 'profile_id' AS key_columns, (SELECT count(*) FROM rider_profiles) AS rows,
       (SELECT count(*) FROM rider_profiles WHERE profile_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT profile_id FROM rider_profiles WHERE profile_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT profile_id FROM rider_profiles WHERE profile_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM rider_profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rider_profiles)) AS identical_repeats
UNION ALL
SELECT 'attendance' AS table_name, 'rider_id, attendance_date' AS key_columns, (SELECT count(*) FROM attendance) AS rows,
       (SELECT count(*) FROM attendance WHERE rider_id IS NULL OR attendance_date IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT rider_id, attendance_date FROM attendance WHERE rider_id IS NOT NULL AND attendance_date IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT rider_id, attendance_date FROM attendance WHERE rider_id IS NOT NULL AND attendance_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM attendance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance)) AS identical_repeats
UNION ALL
SELECT 'deliveries' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM deliveries) AS rows,
       (SELECT count(*) FROM deliveries WHERE order_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM deliveries WHERE order_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT order_id FROM deliveries WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries)) AS identical_repeats
UNION ALL
SELECT 'tickets' AS table_name, 'ticket_id' AS key_columns, (SELECT count(*) FROM tickets) AS rows,
       (SELECT count(*) FROM tickets WHERE ticket_id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT ticket_id FROM tickets WHERE ticket_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT ticket_id FROM tickets WHERE ticket_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets)) AS identical_repeats
UNION ALL
SELECT 'rating_state' AS table_name, 'rider_id, date' AS key_columns, (SELECT count(*) FROM rating_state) AS rows,
       (SELECT count(*) FROM rating_state WHERE rider_id IS NULL OR date IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT rider_id, date FROM rating_state WHERE rider_id IS NOT NULL AND date IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT rider_id, date FROM rating_state WHERE rider_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM rating_state) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_state)) AS identical_repeats
