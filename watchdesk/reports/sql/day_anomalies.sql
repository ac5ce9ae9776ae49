-- Days on which an object sent over five times its mean of the 28 days before.
-- uses: object_events
SELECT object_id_anon, event_day, events, earlier / 28 AS baseline
FROM (
    SELECT *, coalesce(sum(events) OVER (PARTITION BY object_id_anon ORDER BY event_day
                       RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::BIGINT AS earlier
    FROM (SELECT object_id_anon, dttm::DATE AS event_day, count(*) AS events FROM object_events GROUP BY ALL)
)
WHERE event_day >= DATE '2017-01-29' AND events >= 10 AND 28 * events > 5 * earlier
