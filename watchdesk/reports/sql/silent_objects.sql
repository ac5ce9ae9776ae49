-- Objects under guard that sent nothing in the last 30 days of 2019.
-- uses: dim_objects, loaded_events
SELECT o.object_id_anon, client_id, max(dttm) AS last_seen,
       date_diff('second', last_seen, TIMESTAMP '2020-01-01') // 86400 AS silent_days
FROM dim_objects o
LEFT JOIN loaded_events e ON e.object_id_anon = o.object_id_anon AND dttm < TIMESTAMP '2020-01-01'
WHERE guard_code = 1
GROUP BY o.object_id_anon, client_id
HAVING last_seen IS NULL OR last_seen < TIMESTAMP '2020-01-01' - INTERVAL 30 DAY
