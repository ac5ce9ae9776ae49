-- Rows per table, store and month before and after the client with the most cards is erased.
-- uses: dim_objects, dim_event_types, dim_outcomes, raw_events, raw_alarms, fact_alarm_events
WITH client AS (
    SELECT kodorg FROM defobj WHERE kodorg IS NOT NULL GROUP BY kodorg ORDER BY count(*) DESC, kodorg LIMIT 1
), cards AS (
    SELECT 'table' AS store, object_id_anon, client_id FROM dim_objects
    UNION ALL
    SELECT 'quarantine', object_id_anon, kodorg
    FROM (SELECT *, CASE WHEN regexp_full_match(blkhardware, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                         THEN trim(blkhardware, ' ')::DOUBLE END AS hardware FROM card_keys)
    WHERE (kodorg >= 0 AND kateg BETWEEN 0 AND 255 AND guard BETWEEN 0 AND 255 AND created IS NOT NULL
           AND coalesce(hardware BETWEEN 0 AND 255 AND hardware = floor(hardware), true)) IS NOT TRUE
), facts AS (
    SELECT *, object_id_anon IN (
        SELECT object_id_anon FROM cards WHERE client_id = (FROM client) AND object_id_anon <> 'system_id'
    ) AS erased
    FROM (
        SELECT 'raw_events' AS table_name, 'table' AS store, month_key, event_id AS id, object_id_anon FROM raw_events
        UNION ALL
        SELECT 'raw_events', 'quarantine', NULL, eventid, object_id_anon FROM event_keys
        WHERE dttm >= TIMESTAMP '2017-01-01' AND (messlow BETWEEN 0 AND 255) IS NOT TRUE
        UNION ALL
        SELECT 'raw_alarms', 'table', month_key, alarm_id, object_id_anon FROM raw_alarms
        UNION ALL
        SELECT 'raw_alarms', 'quarantine', NULL, alarmid, object_id_anon FROM alarm_keys
        WHERE created >= TIMESTAMP '2017-01-01' AND processed IS NULL
    )
), links AS (
    SELECT 'table' AS store, event_id, alarm_id FROM fact_alarm_events
    UNION ALL
    SELECT 'quarantine', eventid, alarmid FROM alarm_event
    WHERE eventid IS NULL AND alarmid >= (SELECT min(alarm_id) FROM raw_alarms)
), everything AS (
    SELECT table_name, store, month_key, erased FROM facts
    UNION ALL
    SELECT 'dim_objects', store, NULL, client_id = (FROM client) FROM cards
    UNION ALL
    SELECT 'fact_alarm_events', store, NULL,
           event_id IN (SELECT id FROM facts WHERE erased AND table_name = 'raw_events')
           OR alarm_id IN (SELECT id FROM facts WHERE erased AND table_name = 'raw_alarms')
    FROM links
    UNION ALL
    SELECT 'dim_event_types', if(messlow IN (SELECT mess_low FROM dim_event_types), 'table', 'quarantine'), NULL, false
    FROM mess
    UNION ALL
    SELECT 'dim_outcomes', 'table', NULL, false FROM dim_outcomes
)
SELECT table_name, store, month_key, (FROM client) AS client_id,
       count(*) AS rows_before, count(*) FILTER (erased IS NOT TRUE) AS rows_after
FROM everything
GROUP BY table_name, store, month_key
