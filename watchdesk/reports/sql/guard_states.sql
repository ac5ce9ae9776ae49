-- The last arming or disarming signal of each alarm's object.
-- uses: object_alarms, object_events
WITH switches AS (
    SELECT object_id_anon, dttm, max(event_id) AS event_id,
           arg_max(CASE WHEN alarmmess = 'Объект взят' THEN 'armed' ELSE 'disarmed' END, event_id) AS state
    FROM object_events JOIN mess ON messlow = mess_low
    WHERE alarmmess IN ('Объект взят', 'Объект снят')
    GROUP BY ALL
)
SELECT alarm_id, a.object_id_anon, coalesce(state, 'unknown') AS guard_state, event_id AS state_event_id,
       date_diff('second', dttm, created) AS state_seconds
FROM object_alarms a
ASOF LEFT JOIN switches s ON s.object_id_anon = a.object_id_anon AND a.created >= s.dttm
