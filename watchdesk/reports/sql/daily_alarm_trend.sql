-- Alarms per calendar day, with a weekly mean and the count 364 days earlier.
-- uses: raw_alarms
WITH daily AS (
    SELECT alarm_day, count(alarm_id) AS alarms
    FROM (SELECT unnest(generate_series(min(created)::DATE, max(created)::DATE, INTERVAL 1 DAY))::DATE AS alarm_day
          FROM raw_alarms)
    LEFT JOIN raw_alarms ON created::DATE = alarm_day
    GROUP BY alarm_day
)
SELECT alarm_day, alarms, avg(alarms) OVER (ORDER BY alarm_day ROWS 6 PRECEDING) AS mean_7d,
       lag(alarms, 364) OVER (ORDER BY alarm_day) AS alarms_year_ago
FROM daily
