-- The newest version of each event across all months.
-- uses: raw_events, feed_versions
SELECT * EXCLUDE (from_feed)
FROM (SELECT *, false AS from_feed FROM raw_events UNION ALL SELECT *, true FROM feed_versions)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC, from_feed DESC) = 1
