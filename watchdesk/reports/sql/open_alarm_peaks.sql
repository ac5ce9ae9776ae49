-- Each day's greatest number of alarms open at once.
-- uses: raw_alarms
WITH spans AS (
    SELECT created, closed_at FROM raw_alarms WHERE closed_at > created
), instants AS (
    SELECT moment, opening, count(*) AS open_now
    FROM (SELECT created AS moment, count(*) AS opening FROM spans GROUP BY ALL)
    JOIN spans ON created <= moment AND moment < closed_at
    GROUP BY ALL
)
SELECT moment::DATE AS alarm_day, sum(opening)::BIGINT AS opened, max(open_now) AS peak_open,
       first(moment ORDER BY open_now DESC, moment) AS peak_at
FROM instants
GROUP BY ALL
