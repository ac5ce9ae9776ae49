-- Keys that share their id with another key.
-- uses: keyed_rows
SELECT grp, mdm, object_id_anon, count(*) OVER (PARTITION BY object_id_anon) AS keys_sharing,
       bool_or(source_table = 'defobj') AS has_card,
       count(*) FILTER (source_table = 'event_data') AS event_rows,
       count(*) FILTER (source_table = 'alarm') AS alarm_rows
FROM keyed_rows
WHERE grp <> 0 AND mdm IS NOT NULL
GROUP BY grp, mdm, object_id_anon
QUALIFY keys_sharing > 1
