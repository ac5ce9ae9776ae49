-- Every alarm with its masked object, outcome, handling time and first signal.
-- uses: raw_alarms, dim_objects, dim_outcomes, dim_event_types, linked_events
WITH signals AS (
    SELECT alarm_id, count(*) AS signals, first(event_id ORDER BY dttm, event_id) AS first_event_id,
           first(mess_low ORDER BY dttm, event_id) AS mess_low
    FROM linked_events
    GROUP BY alarm_id
)
SELECT alarm_id, created, object_id_anon, result_code, object_name, address, client_id, result_description,
       date_diff('second', created, closed_at) AS handling_seconds, dispatched_at IS NOT NULL AS was_dispatched,
       coalesce(s.signals, 0) AS linked_events, first_event_id, alarm_mess AS first_message
FROM raw_alarms
LEFT JOIN dim_objects USING (object_id_anon)
LEFT JOIN dim_outcomes USING (result_code)
LEFT JOIN signals s USING (alarm_id)
LEFT JOIN dim_event_types USING (mess_low)
