-- Runs of ten or more events of one object, each within five minutes of the one before.
-- uses: object_events
WITH marked AS (
    SELECT *, date_diff('second', lag(dttm) OVER (PARTITION BY object_id_anon ORDER BY dttm), dttm) > 300 AS after_pause
    FROM object_events
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY object_id_anon ORDER BY dttm) AS run_no FROM marked
)
SELECT object_id_anon, min(dttm) AS started_at, max(dttm) AS ended_at, count(*) AS events
FROM numbered
GROUP BY object_id_anon, run_no
HAVING count(*) >= 10
