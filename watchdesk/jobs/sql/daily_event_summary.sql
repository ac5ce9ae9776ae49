-- Events, orphans and objects per day and type, after the extracts have been merged.
-- uses: reloaded_events
SELECT dttm::DATE AS event_day, mess_low, count(*) AS events, count(*) FILTER (NOT has_object_ref) AS orphans,
       count(DISTINCT object_id_anon) AS objects
FROM reloaded_events
GROUP BY ALL
