-- The rules on lifecycle times that each alarm breaks.
-- uses: raw_alarms
SELECT alarm_id, 'closed_before_created' AS rule_name, date_diff('second', closed_at, created) AS seconds_off
FROM raw_alarms WHERE closed_at < created
UNION ALL SELECT alarm_id, 'dispatched_before_created', date_diff('second', dispatched_at, created)
FROM raw_alarms WHERE dispatched_at < created
UNION ALL SELECT alarm_id, 'arrived_before_dispatched', date_diff('second', arrived_at, dispatched_at)
FROM raw_alarms WHERE arrived_at < dispatched_at
UNION ALL SELECT alarm_id, 'closed_before_arrived', date_diff('second', closed_at, arrived_at)
FROM raw_alarms WHERE closed_at < arrived_at
UNION ALL SELECT alarm_id, 'arrived_without_dispatch', NULL
FROM raw_alarms WHERE arrived_at IS NOT NULL AND dispatched_at IS NULL
