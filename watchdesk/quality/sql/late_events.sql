-- Events at which an object's time steps back by more than a minute.
-- uses: object_events
SELECT event_id, object_id_anon, dttm, lag(event_id) OVER arrival AS previous_event_id,
       date_diff('second', dttm, lag(dttm) OVER arrival) AS seconds_back
FROM object_events
WINDOW arrival AS (PARTITION BY object_id_anon ORDER BY event_id)
QUALIFY seconds_back > 60
