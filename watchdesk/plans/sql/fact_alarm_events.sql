-- The links from the first loaded alarm on.
-- uses: raw_alarms
SELECT DISTINCT eventid AS event_id, alarmid AS alarm_id, TIMESTAMP '2020-01-01' AS loaded_at
FROM alarm_event
WHERE eventid IS NOT NULL AND alarmid >= (SELECT min(alarm_id) FROM raw_alarms)
