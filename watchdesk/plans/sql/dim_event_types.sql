-- The event type dimension.
SELECT messlow::SMALLINT AS mess_low, alarmmess AS alarm_mess, category::SMALLINT AS category_id,
       c.name AS category_name, coalesce(isalarm = '*', false) AS is_alarm, TIMESTAMP '2020-01-01' AS loaded_at
FROM mess m
LEFT JOIN mess_cat c ON c.id = m.category
WHERE messlow BETWEEN 0 AND 255 AND category BETWEEN 0 AND 255
