-- Events and alarm signals per hour and category.
-- uses: typed_events
SELECT date_trunc('hour', dttm) AS hour_start, category_name, count(*) AS events,
       count(*) FILTER (is_alarm) AS alarm_signals
FROM typed_events
GROUP BY ALL
