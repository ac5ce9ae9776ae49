-- The ordered signal codes of each alarm.
-- uses: raw_alarms, linked_events
SELECT alarm_id, count(event_id) AS signals, min(dttm) AS first_dttm, max(dttm) AS last_dttm,
       string_agg(mess_low::VARCHAR, '>' ORDER BY dttm, event_id) AS code_path
FROM raw_alarms LEFT JOIN linked_events USING (alarm_id)
GROUP BY alarm_id
