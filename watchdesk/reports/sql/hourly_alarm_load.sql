-- Alarms and dispatches in each hour of the week.
-- uses: raw_alarms
SELECT (slot // 24 + 1)::INTEGER AS weekday_no, (slot % 24)::INTEGER AS hour_no, count(alarm_id) AS alarms,
       count(dispatched_at) AS dispatched, dispatched / nullif(alarms, 0) AS dispatch_rate
FROM range(168) slots (slot)
LEFT JOIN raw_alarms ON (isodow(created) - 1) * 24 + hour(created) = slot
GROUP BY slot
