-- Loaded events of single objects.
-- uses: loaded_events
SELECT * FROM loaded_events WHERE object_id_anon NOT IN ('unknown_id', 'system_id')
