-- The events that a load accepts.
-- uses: event_keys
SELECT eventid AS event_id, object_id_anon, date_trunc('second', dttm) AS dttm, messlow::SMALLINT AS mess_low,
       strftime(dttm, '%Y%m')::INTEGER AS month_key
FROM event_keys
WHERE dttm >= TIMESTAMP '2017-01-01' AND messlow BETWEEN 0 AND 255
