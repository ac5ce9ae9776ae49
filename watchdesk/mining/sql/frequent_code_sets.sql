-- Sets of event types found in at least three alarms and a thousandth of all, grown one code at a time.
-- uses: linked_events
WITH RECURSIVE items AS (
    SELECT DISTINCT alarm_id, mess_low FROM linked_events
), baskets AS (
    SELECT count(DISTINCT alarm_id) AS total FROM items
), sets (codes, holders) AS (
    SELECT []::SMALLINT[], list(DISTINCT alarm_id) FROM items
    UNION ALL
    SELECT list_append(codes, mess_low), list(alarm_id)
    FROM (SELECT codes, unnest(holders) AS alarm_id FROM sets) JOIN items USING (alarm_id)
    WHERE mess_low > coalesce(codes[-1], -1)
    GROUP BY codes, mess_low
    HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT total FROM baskets)
)
SELECT array_to_string(codes, ',') AS code_set, len(codes)::INTEGER AS set_size, len(holders) AS alarms,
       len(holders) / (SELECT total FROM baskets) AS support
FROM sets
WHERE len(codes) > 0
