-- Every loadable row of the nightly extracts as a version of an event.
-- uses: card_keys
SELECT event_id, object_id_anon, dttm, mess_low,
       object_id_anon IN (SELECT object_id_anon FROM card_keys) AS has_object_ref,
       loaded_at, strftime(dttm, '%Y%m')::INTEGER AS month_key
FROM (
    SELECT eventid AS event_id, date_trunc('second', dttm) AS dttm, messlow::SMALLINT AS mess_low,
           extracted_at AS loaded_at,
           CASE WHEN grp IS NULL OR mdm IS NULL THEN 'unknown_id'
                WHEN grp = 0 THEN 'system_id'
                ELSE left(sha256(grp || '-' || mdm), 8) END AS object_id_anon
    FROM event_feed
    WHERE dttm >= TIMESTAMP '2017-01-01' AND messlow BETWEEN 0 AND 255
)
