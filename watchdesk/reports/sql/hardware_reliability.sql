-- Lost links and alarms per object for each hardware model.
-- uses: dim_objects, typed_events, raw_alarms
WITH per_object AS (
    SELECT hardware_name,
           (SELECT count(*) FROM typed_events e WHERE e.object_id_anon = o.object_id_anon) AS signals,
           (SELECT count(*) FROM typed_events e
            WHERE e.object_id_anon = o.object_id_anon AND alarm_mess = 'Канал потерян') AS losses,
           (SELECT count(*) FROM raw_alarms a WHERE a.object_id_anon = o.object_id_anon) AS incidents
    FROM dim_objects o
)
SELECT hardware_name, count(*) AS objects, sum(signals)::BIGINT AS events, sum(losses)::BIGINT AS link_losses,
       sum(incidents)::BIGINT AS alarms, avg(losses) AS losses_per_object, avg(incidents) AS alarms_per_object
FROM per_object
GROUP BY ALL
