-- Missing and out-of-range values per checked source column.
WITH cards AS (
    SELECT *, CASE WHEN regexp_full_match(blkhardware, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                   THEN trim(blkhardware, ' ')::DOUBLE END AS hardware
    FROM defobj
)
SELECT 'defobj' AS source_table, 'kodorg' AS column_name, count(*) AS rows_checked,
       count(*) - count(kodorg) AS null_values, count(*) FILTER (kodorg < 0) AS out_of_range FROM cards
UNION ALL SELECT 'defobj', 'kateg', count(*), count(*) - count(kateg),
       count(*) FILTER (kateg NOT BETWEEN 0 AND 255) FROM cards
UNION ALL SELECT 'defobj', 'guard', count(*), count(*) - count(guard),
       count(*) FILTER (guard NOT BETWEEN 0 AND 255) FROM cards
UNION ALL SELECT 'defobj', 'blkhardware', count(*), 0,
       count(*) FILTER (hardware NOT BETWEEN 0 AND 255 OR hardware <> floor(hardware)) FROM cards
UNION ALL SELECT 'defobj', 'created', count(*), count(*) - count(created), 0 FROM cards
UNION ALL SELECT 'mess', 'messlow', count(*), count(*) - count(messlow),
       count(*) FILTER (messlow NOT BETWEEN 0 AND 255) FROM mess
UNION ALL SELECT 'mess', 'category', count(*), count(*) - count(category),
       count(*) FILTER (category NOT BETWEEN 0 AND 255) FROM mess
UNION ALL SELECT 'event_data', 'dttm', count(*), count(*) - count(dttm), 0 FROM event_data
UNION ALL SELECT 'event_data', 'messlow', count(*), count(*) - count(messlow),
       count(*) FILTER (messlow NOT BETWEEN 0 AND 255) FROM event_data
UNION ALL SELECT 'alarm', 'created', count(*), count(*) - count(created), 0 FROM alarm
UNION ALL SELECT 'alarm', 'processed', count(*), count(*) - count(processed), 0 FROM alarm
UNION ALL SELECT 'alarm_event', 'eventid', count(*), count(*) - count(eventid), 0 FROM alarm_event
UNION ALL SELECT 'alarm_event', 'alarmid', count(*), count(*) - count(alarmid), 0 FROM alarm_event
