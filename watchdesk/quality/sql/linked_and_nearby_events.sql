-- Each alarm's linked events, its object's events within five minutes, and those that are both.
-- uses: object_events, object_alarms
WITH linked AS (
    SELECT DISTINCT alarmid AS alarm_id, event_id FROM alarm_event JOIN object_events ON event_id = eventid
), nearby AS (
    SELECT alarm_id, event_id
    FROM object_alarms JOIN object_events USING (object_id_anon)
    WHERE dttm BETWEEN created - INTERVAL 300 SECOND AND created + INTERVAL 300 SECOND
)
SELECT alarm_id,
       (SELECT count(*) FROM linked l WHERE l.alarm_id = a.alarm_id) AS linked_events,
       (SELECT count(*) FROM nearby n WHERE n.alarm_id = a.alarm_id) AS nearby_events,
       (SELECT count(*) FROM (FROM linked INTERSECT FROM nearby) b WHERE b.alarm_id = a.alarm_id) AS linked_nearby
FROM object_alarms a
