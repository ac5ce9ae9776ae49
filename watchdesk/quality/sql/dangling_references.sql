-- Null and unmatched values of the six foreign keys.
-- uses: dim_objects, dim_event_types, dim_outcomes, raw_events, raw_alarms, fact_alarm_events
WITH foreign_keys (child_table, parent_table) AS (
    VALUES ('raw_events', 'dim_objects'), ('raw_events', 'dim_event_types'), ('raw_alarms', 'dim_objects'),
           ('raw_alarms', 'dim_outcomes'), ('fact_alarm_events', 'raw_events'), ('fact_alarm_events', 'raw_alarms')
), refs (child_table, parent_table, value, matched) AS (
    SELECT 'raw_events', 'dim_objects', object_id_anon, object_id_anon IN (SELECT object_id_anon FROM dim_objects)
    FROM raw_events
    UNION ALL SELECT 'raw_events', 'dim_event_types', mess_low::VARCHAR, mess_low IN (SELECT mess_low FROM dim_event_types)
    FROM raw_events
    UNION ALL SELECT 'raw_alarms', 'dim_objects', object_id_anon, object_id_anon IN (SELECT object_id_anon FROM dim_objects)
    FROM raw_alarms
    UNION ALL SELECT 'raw_alarms', 'dim_outcomes', result_code::VARCHAR, result_code IN (SELECT result_code FROM dim_outcomes)
    FROM raw_alarms
    UNION ALL SELECT 'fact_alarm_events', 'raw_events', event_id::VARCHAR, event_id IN (SELECT event_id FROM raw_events)
    FROM fact_alarm_events
    UNION ALL SELECT 'fact_alarm_events', 'raw_alarms', alarm_id::VARCHAR, alarm_id IN (SELECT alarm_id FROM raw_alarms)
    FROM fact_alarm_events
)
SELECT k.child_table, k.parent_table, count(r.child_table) AS child_rows, child_rows - count(value) AS null_refs,
       count(value) FILTER (NOT matched) AS dangling_rows, count(DISTINCT value) FILTER (NOT matched) AS dangling_keys
FROM foreign_keys k
LEFT JOIN refs r ON r.child_table = k.child_table AND r.parent_table = k.parent_table
GROUP BY k.child_table, k.parent_table
