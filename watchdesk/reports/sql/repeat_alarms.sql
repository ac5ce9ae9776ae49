-- Alarms within a day of the same object's previous one.
-- uses: object_alarms
SELECT alarm_id, object_id_anon, lag(alarm_id) OVER in_time AS previous_alarm_id,
       lag(result_code) OVER in_time AS previous_result_code,
       date_diff('second', lag(created) OVER in_time, created) AS gap_seconds
FROM object_alarms
WINDOW in_time AS (PARTITION BY object_id_anon ORDER BY created, alarm_id)
QUALIFY gap_seconds <= 86400
