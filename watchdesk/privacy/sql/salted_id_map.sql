-- Salted ids beside the short ones, with their rows in each table.
-- uses: keyed_rows
SELECT CASE WHEN object_id_anon IN ('unknown_id', 'system_id') THEN object_id_anon
            ELSE left(sha256('demo-salt:' || grp || '-' || mdm), 16) END AS new_object_id,
       object_id_anon,
       count(*) FILTER (source_table = 'defobj') AS card_rows,
       count(*) FILTER (source_table = 'event_data') AS event_rows,
       count(*) FILTER (source_table = 'alarm') AS alarm_rows
FROM keyed_rows
GROUP BY ALL
