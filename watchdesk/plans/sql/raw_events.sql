-- The event fact table.
-- uses: loaded_events, card_keys
SELECT event_id, object_id_anon, dttm, mess_low,
       object_id_anon IN (SELECT object_id_anon FROM card_keys) AS has_object_ref,
       TIMESTAMP '2020-01-01' AS loaded_at, month_key
FROM loaded_events
