-- Each linked pair of a loaded alarm and a loaded event.
-- uses: linked_events
SELECT alarm_id, event_id, created, dttm, mess_low, date_diff('second', dttm, created) AS lag_seconds
FROM linked_events
