-- The cards that appeared in or vanished from each dump. A damaged line counts if its key is plain ASCII.
-- uses: dump_line_keys
WITH sightings AS (
    SELECT dumped_at, object_id_anon, true AS is_sure FROM dump_line_keys
    UNION ALL
    SELECT dumped_at,
           CASE WHEN f[1] = '' OR f[2] = '' THEN 'unknown_id'
                WHEN group_no IN ('0', '-0') THEN 'system_id'
                ELSE left(sha256(group_no || '-' || f[2]), 8) END,
           len(f) > 2
    FROM (
        SELECT dumped_at, string_split(raw_line::VARCHAR, '|') AS f,
               if(regexp_full_match(f[1], ' *[+-]?[0-9]+ *'), trim(f[1], ' ')::BIGNUM::VARCHAR, '-1') AS group_no
        FROM defobj_dump
    )
    WHERE NOT contains(f[1] || f[2], '\x')
), dumps AS (
    SELECT dumped_at, lag(dumped_at) OVER (ORDER BY dumped_at) AS earlier
    FROM (SELECT DISTINCT dumped_at FROM sightings)
    QUALIFY earlier IS NOT NULL
), held AS (
    SELECT object_id_anon, dumped_at, is_sure FROM sightings JOIN dumps USING (dumped_at)
), expected AS (
    SELECT object_id_anon, dumps.dumped_at, is_sure FROM sightings JOIN dumps ON sightings.dumped_at = earlier
)
SELECT object_id_anon, dumped_at, 'appeared' AS change_kind
FROM held ANTI JOIN expected USING (object_id_anon, dumped_at) WHERE is_sure
UNION
SELECT object_id_anon, dumped_at, 'vanished'
FROM expected ANTI JOIN held USING (object_id_anon, dumped_at) WHERE is_sure
