-- Rows per month before and after the months of 2017 are removed.
-- uses: loaded_events, raw_alarms
SELECT table_name, month_key, count(*) AS rows_before, count(*) FILTER (month_key >= 201801) AS rows_after
FROM (SELECT 'raw_events' AS table_name, month_key FROM loaded_events
      UNION ALL SELECT 'raw_alarms', month_key FROM raw_alarms)
GROUP BY ALL
