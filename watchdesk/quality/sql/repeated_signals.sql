-- Signals of one object, second and type that are stored under several ids.
-- uses: object_events
SELECT object_id_anon, dttm, mess_low, min(event_id) AS first_event_id, count(*) AS copies
FROM object_events
GROUP BY ALL
HAVING copies > 1
