-- The share of events linked to an alarm, per month and category.
-- uses: typed_events, linked_events
SELECT month_key, category_name, count(*) AS events,
       count(*) FILTER (event_id IN (SELECT event_id FROM linked_events)) AS converted, converted / count(*) AS rate
FROM typed_events
GROUP BY month_key, category_name
