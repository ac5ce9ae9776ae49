-- The latest extracted version of each event within its month.
-- uses: feed_versions
SELECT * FROM feed_versions QUALIFY row_number() OVER (PARTITION BY month_key, event_id ORDER BY loaded_at DESC) = 1
