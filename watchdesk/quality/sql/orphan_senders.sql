-- Objects that send events but have no card.
-- uses: object_events, card_keys
SELECT object_id_anon, count(*) AS events, min(dttm) AS first_seen, max(dttm) AS last_seen,
       count(DISTINCT dttm::DATE) AS active_days, count(DISTINCT mess_low) AS event_types
FROM object_events ANTI JOIN card_keys USING (object_id_anon)
GROUP BY ALL
