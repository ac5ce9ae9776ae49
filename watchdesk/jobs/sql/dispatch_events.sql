-- The events linked to any alarm with a dispatch, stored or not.
-- uses: raw_events
SELECT eventid AS event_id, e.event_id IS NOT NULL AS is_found, object_id_anon, dttm, mess_low, has_object_ref
FROM (SELECT DISTINCT eventid FROM alarm_event JOIN alarm USING (alarmid) WHERE sent IS NOT NULL AND eventid IS NOT NULL)
LEFT JOIN raw_events e ON e.event_id = eventid
