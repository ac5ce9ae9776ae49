-- Periods in which a dumped object kept one status, hardware and client.
-- uses: valid_dump_cards
WITH per_dump AS (
    SELECT object_id_anon, dumped_at, guard_code, hardware_code, client_id
    FROM valid_dump_cards
    QUALIFY line_id = max(line_id) OVER (PARTITION BY object_id_anon, dumped_at)
), changes AS (
    SELECT * FROM per_dump
    QUALIFY [guard_code, hardware_code, client_id] IS DISTINCT FROM
            lag([guard_code, hardware_code, client_id]) OVER (PARTITION BY object_id_anon ORDER BY dumped_at)
)
SELECT object_id_anon, (row_number() OVER in_time)::INTEGER AS version_no, dumped_at AS valid_from,
       lead(dumped_at) OVER in_time AS valid_to, guard_code, hardware_code, client_id
FROM changes
WINDOW in_time AS (PARTITION BY object_id_anon ORDER BY dumped_at)
