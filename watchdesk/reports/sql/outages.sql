-- Link and mains outages, from a first loss to the next recovery.
-- uses: object_events
WITH signals AS (
    SELECT object_id_anon, dttm, event_id, alarmmess IN ('Канал потерян', 'Сеть пропала') AS is_loss,
           CASE WHEN alarmmess LIKE 'Канал%' THEN 'link' ELSE 'mains' END AS outage_kind
    FROM object_events JOIN mess ON messlow = mess_low
    WHERE alarmmess IN ('Канал потерян', 'Канал восстановлен', 'Сеть пропала', 'Сеть восстановлена')
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_loss) OVER (PARTITION BY object_id_anon, outage_kind
                                                  ORDER BY dttm DESC, event_id DESC) AS recoveries_to_come
    FROM signals
)
SELECT first(event_id ORDER BY dttm, event_id) AS start_event_id, object_id_anon, outage_kind, min(dttm) AS started_at,
       max(dttm) FILTER (NOT is_loss) AS ended_at, date_diff('second', started_at, ended_at) AS outage_seconds,
       count(*) FILTER (is_loss) AS loss_signals
FROM numbered
GROUP BY object_id_anon, outage_kind, recoveries_to_come
HAVING loss_signals > 0
