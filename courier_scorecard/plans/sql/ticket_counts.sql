-- Counted tickets per rider-day.
SELECT t.rider_id, CAST(t.date_raised AS DATE) AS date,
       count(*) FILTER (WHERE c.category IS NOT NULL AND NOT contains(lower(c.category), 'addition')) AS tickets_count,
       -10 * count(*) FILTER (WHERE c.category IS NOT NULL AND NOT contains(lower(c.category), 'addition')) AS ticket_points,
       count(DISTINCT t.ticket_id) AS all_tickets
FROM (SELECT DISTINCT * FROM tickets) t
LEFT JOIN ticket_categories c ON c.category_id = t.category_id
WHERE t.rider_id IS NOT NULL
GROUP BY 1, 2
