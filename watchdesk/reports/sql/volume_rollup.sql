-- Event volume and distinct objects at four grains.
-- uses: typed_events
SELECT CASE grouping(event_year, month_key, category_name)
           WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       event_year, month_key, category_name, count(*) AS events, count(*) FILTER (is_alarm) AS alarm_signals,
       count(DISTINCT object_id_anon) FILTER (object_id_anon NOT IN ('unknown_id', 'system_id')) AS objects
FROM (SELECT *, year(dttm)::INTEGER AS event_year FROM typed_events)
GROUP BY ROLLUP (event_year, month_key, category_name)
HAVING count(*) > 0
