-- Monthly statistics of the dispatch, travel and handling times.
-- uses: raw_alarms
WITH durations AS (
    SELECT month_key, unnest(['dispatch', 'travel', 'handling']) AS stage,
           unnest([date_diff('second', created, dispatched_at), date_diff('second', dispatched_at, arrived_at),
                   date_diff('second', created, closed_at)]) AS duration
    FROM raw_alarms
)
SELECT month_key, stage, count(*) AS alarms, avg(duration) AS mean_seconds,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds, max(duration) AS max_seconds
FROM durations
WHERE duration >= 0
GROUP BY month_key, stage
