-- Each loaded event once per loaded alarm that it is linked to.
-- uses: loaded_events, raw_alarms
SELECT DISTINCT a.alarm_id, a.created, e.*
FROM alarm_event l
JOIN raw_alarms a ON a.alarm_id = l.alarmid
JOIN loaded_events e ON e.event_id = l.eventid
