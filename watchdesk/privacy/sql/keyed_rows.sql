-- The key and id of every row of the three tables that name objects.
-- uses: card_keys, event_keys, alarm_keys
SELECT 'defobj' AS source_table, grp, mdm, object_id_anon FROM card_keys
UNION ALL SELECT 'event_data', grp, mdm, object_id_anon FROM event_keys
UNION ALL SELECT 'alarm', grp, mdm, object_id_anon FROM alarm_keys
