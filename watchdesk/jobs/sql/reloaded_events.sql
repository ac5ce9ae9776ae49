-- The event table after the extracts have been merged into the archive.
-- uses: raw_events, feed_versions
SELECT * EXCLUDE (from_feed)
FROM (SELECT *, false AS from_feed FROM raw_events UNION ALL SELECT *, true FROM feed_versions)
QUALIFY row_number() OVER (PARTITION BY month_key, event_id ORDER BY loaded_at DESC, from_feed DESC) = 1
