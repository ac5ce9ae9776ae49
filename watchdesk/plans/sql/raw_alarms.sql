-- The alarm fact table.
-- uses: alarm_keys
SELECT alarmid AS alarm_id, object_id_anon,
       date_trunc('second', created) AS created, date_trunc('second', processed) AS closed_at,
       date_trunc('second', sent) AS dispatched_at, date_trunc('second', arrived) AS arrived_at,
       result AS result_code, TIMESTAMP '2020-01-01' AS loaded_at, strftime(created, '%Y%m')::INTEGER AS month_key
FROM alarm_keys
WHERE created >= TIMESTAMP '2017-01-01' AND processed IS NOT NULL
