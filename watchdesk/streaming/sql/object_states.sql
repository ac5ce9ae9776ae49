-- Each object's latest signal and guard state.
-- uses: object_events
SELECT object_id_anon, count(*) AS events, max(dttm) AS last_dttm,
       last(mess_low ORDER BY dttm, event_id) AS last_mess_low,
       CASE last(alarmmess ORDER BY dttm, event_id) FILTER (alarmmess IN ('Объект взят', 'Объект снят'))
           WHEN 'Объект взят' THEN 'armed' WHEN 'Объект снят' THEN 'disarmed' ELSE 'unknown' END AS guard_state
FROM object_events LEFT JOIN mess ON messlow = mess_low
GROUP BY object_id_anon
