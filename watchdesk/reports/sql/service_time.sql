-- Seconds per object and month spent armed, without radio link and without mains, up to the end of 2019.
-- uses: object_events
WITH states (wording, state, begins) AS (
    VALUES ('Объект взят', 'armed', true), ('Объект снят', 'armed', false),
           ('Канал потерян', 'link', true), ('Канал восстановлен', 'link', false),
           ('Сеть пропала', 'mains', true), ('Сеть восстановлена', 'mains', false)
), spans AS (
    SELECT object_id_anon, state, dttm AS started,
           lead(dttm, 1, TIMESTAMP '2020-01-01') OVER (PARTITION BY object_id_anon, state ORDER BY dttm, event_id) AS ended
    FROM object_events
    JOIN mess ON messlow = mess_low
    JOIN states ON wording = alarmmess
    WHERE dttm < TIMESTAMP '2020-01-01'
    QUALIFY begins AND ended > started
), parts AS (
    SELECT *, date_diff('second', greatest(started, first_day), least(ended, first_day + INTERVAL 1 MONTH)) AS duration
    FROM spans
    JOIN range(TIMESTAMP '2017-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 MONTH) calendar (first_day)
      ON first_day < ended AND started < first_day + INTERVAL 1 MONTH
)
SELECT object_id_anon, strftime(first_day, '%Y%m')::INTEGER AS month_key,
       sum(if(state = 'armed', duration, 0))::BIGINT AS armed_seconds,
       sum(if(state = 'link', duration, 0))::BIGINT AS link_down_seconds,
       sum(if(state = 'mains', duration, 0))::BIGINT AS mains_down_seconds
FROM parts
GROUP BY ALL
