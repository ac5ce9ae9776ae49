-- The stored events of one period.
-- uses: raw_events
SELECT * EXCLUDE (loaded_at)
FROM raw_events
WHERE dttm >= TIMESTAMP '2018-11-15 12:00:00' AND dttm < TIMESTAMP '2019-02-10'
