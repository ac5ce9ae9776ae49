-- Loaded events with what the source knows about their type.
-- uses: loaded_events
SELECT e.*, m.alarmmess AS alarm_mess, c.name AS category_name, coalesce(m.isalarm = '*', false) AS is_alarm
FROM loaded_events e
LEFT JOIN mess m ON m.messlow = e.mess_low
LEFT JOIN mess_cat c ON c.id = m.category
