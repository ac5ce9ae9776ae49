-- Clusters of alarms that share events.
-- uses: raw_alarms
WITH RECURSIVE links AS (
    SELECT DISTINCT alarm_id, eventid FROM alarm_event JOIN raw_alarms ON alarm_id = alarmid
), edges AS (
    SELECT DISTINCT a.alarm_id AS here, b.alarm_id AS there FROM links a JOIN links b USING (eventid)
), reached (alarm_id, origin) AS (
    SELECT alarm_id, alarm_id FROM raw_alarms
    UNION
    SELECT there, origin FROM reached JOIN edges ON here = alarm_id WHERE there > origin
)
SELECT alarm_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_alarms
FROM reached
GROUP BY alarm_id
