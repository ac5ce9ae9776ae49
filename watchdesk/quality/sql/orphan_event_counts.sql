-- Events without a card, of the desk itself, and of no known sender.
-- uses: raw_events
SELECT count(*) AS events, count(*) FILTER (NOT has_object_ref) AS orphans,
       count(*) FILTER (object_id_anon = 'system_id') AS system_events,
       count(*) FILTER (object_id_anon = 'unknown_id') AS unknown_events,
       orphans / nullif(count(*), 0) AS orphan_share
FROM raw_events
