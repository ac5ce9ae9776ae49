-- The events that a load by id adds to the archive.
-- uses: raw_events, feed_versions
SELECT DISTINCT * REPLACE (TIMESTAMP '2020-04-02' AS loaded_at)
FROM feed_versions v
WHERE v.loaded_at = (SELECT max(extracted_at) FROM event_feed WHERE eventid = v.event_id)
  AND coalesce(event_id > (SELECT max(event_id) FROM raw_events), true)
