-- Distinct unusable source rows with their first failing rule.
WITH d AS (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL),
dl AS (SELECT order_id, max(updated_at) AS latest FROM deliveries GROUP BY 1),
a AS (SELECT *, count(*) AS copies FROM attendance GROUP BY ALL),
al AS (SELECT rider_id, attendance_date, max(marked_at) AS latest FROM attendance GROUP BY 1, 2),
t AS (SELECT *, count(*) AS copies FROM tickets GROUP BY ALL),
c AS (SELECT *, count(*) AS copies FROM chain_slas GROUP BY ALL),
flags AS (
  SELECT 'deliveries' AS table_name, d.order_id AS record_id, CAST(d.scheduled_time AS DATE) AS day,
         d.updated_at AS recorded_at,
         CASE WHEN d.updated_at < dl.latest THEN 'superseded'
              WHEN d.rider_id IS NULL THEN 'no_rider'
              WHEN d.rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
              WHEN d.seller_id IS NULL OR d.seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'unknown_seller'
              WHEN d.copies > 1 THEN 'repeat' END AS rule, d.copies
  FROM d JOIN dl ON dl.order_id = d.order_id
  UNION ALL
  SELECT 'attendance', a.rider_id, a.attendance_date, a.marked_at,
         CASE WHEN a.marked_at < al.latest THEN 'superseded'
              WHEN a.rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
              WHEN a.copies > 1 THEN 'repeat' END, a.copies
  FROM a JOIN al ON al.rider_id = a.rider_id AND al.attendance_date = a.attendance_date
  UNION ALL
  SELECT 'tickets', t.ticket_id, CAST(t.date_raised AS DATE), t.logged_at,
         CASE WHEN t.rider_id IS NULL THEN 'no_rider'
              WHEN t.rider_id NOT IN (SELECT rider_id FROM riders) THEN 'unknown_rider'
              WHEN t.category_id IS NULL OR t.category_id NOT IN (SELECT category_id FROM ticket_categories)
                THEN 'unknown_category'
              WHEN t.copies > 1 THEN 'repeat' END, t.copies
  FROM t
  UNION ALL
  SELECT 'chain_slas', c.chain_id, NULL::DATE, NULL::TIMESTAMP, CASE WHEN c.copies > 1 THEN 'repeat' END, c.copies
  FROM c)
SELECT * FROM flags WHERE rule IS NOT NULL
