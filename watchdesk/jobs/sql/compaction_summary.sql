-- Stored versions and kept rows per month.
-- uses: raw_events, feed_versions, reloaded_events
WITH versions AS (
    SELECT month_key, count(*) AS rows_before FROM (FROM raw_events UNION ALL FROM feed_versions) GROUP BY ALL
)
SELECT month_key, rows_before, count(*) AS rows_after, min(event_id) AS min_event_id, max(event_id) AS max_event_id,
       count(*) FILTER (loaded_at > TIMESTAMP '2020-01-01') AS replaced_or_new
FROM reloaded_events JOIN versions USING (month_key)
GROUP BY ALL
