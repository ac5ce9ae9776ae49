-- Alarm signals without an alarm, and the alarms that their object had open.
-- uses: typed_events, raw_alarms
SELECT event_id, object_id_anon, dttm, mess_low,
       CASE WHEN object_id_anon NOT IN ('unknown_id', 'system_id') THEN (
           SELECT count(*) FROM raw_alarms a
           WHERE a.object_id_anon = e.object_id_anon AND a.created <= e.dttm AND e.dttm < a.closed_at
       ) END AS open_alarms
FROM typed_events e
WHERE is_alarm AND NOT EXISTS (FROM alarm_event JOIN raw_alarms ON alarmid = alarm_id WHERE eventid = e.event_id)
