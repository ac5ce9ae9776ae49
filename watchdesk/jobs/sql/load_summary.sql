-- Source, stored and rejected rows and months per table after one full load.
-- uses: dim_objects, dim_event_types, dim_outcomes, raw_events, raw_alarms, fact_alarm_events
SELECT 'dim_objects' AS table_name, count(*) AS source_rows, (SELECT count(*) FROM dim_objects) AS stored_rows,
       count(*) FILTER ((kodorg >= 0 AND kateg BETWEEN 0 AND 255 AND guard BETWEEN 0 AND 255 AND created IS NOT NULL
                         AND coalesce(hardware BETWEEN 0 AND 255 AND hardware = floor(hardware), true)) IS NOT TRUE)
           AS rejected_rows,
       NULL::BIGINT AS months
FROM (SELECT *, CASE WHEN regexp_full_match(blkhardware, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                     THEN trim(blkhardware, ' ')::DOUBLE END AS hardware FROM defobj)
UNION ALL
SELECT 'dim_event_types', count(*), (SELECT count(*) FROM dim_event_types),
       count(*) FILTER ((messlow BETWEEN 0 AND 255 AND category BETWEEN 0 AND 255) IS NOT TRUE), NULL
FROM mess
UNION ALL
SELECT 'dim_outcomes', count(*), (SELECT count(*) FROM dim_outcomes), 0, NULL FROM otvet
UNION ALL
SELECT 'raw_events', count(*), (SELECT count(*) FROM raw_events),
       count(*) FILTER (dttm >= TIMESTAMP '2017-01-01' AND (messlow BETWEEN 0 AND 255) IS NOT TRUE),
       (SELECT count(DISTINCT month_key) FROM raw_events)
FROM event_data
UNION ALL
SELECT 'raw_alarms', count(*), (SELECT count(*) FROM raw_alarms),
       count(*) FILTER (created >= TIMESTAMP '2017-01-01' AND processed IS NULL),
       (SELECT count(DISTINCT month_key) FROM raw_alarms)
FROM alarm
UNION ALL
SELECT 'fact_alarm_events', count(*), (SELECT count(*) FROM fact_alarm_events),
       count(*) FILTER (eventid IS NULL AND alarmid >= (SELECT min(alarm_id) FROM raw_alarms)), NULL
FROM alarm_event
