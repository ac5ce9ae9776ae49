-- Loaded alarms of single objects.
-- uses: raw_alarms
SELECT * FROM raw_alarms WHERE object_id_anon NOT IN ('unknown_id', 'system_id')
