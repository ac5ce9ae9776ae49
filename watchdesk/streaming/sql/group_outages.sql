-- Ten-minute windows in which five or more cells of a radio group lost their link.
SELECT grp, window_start, count(DISTINCT mdm) AS cells, count(*) AS losses
FROM (
    SELECT grp, mdm, time_bucket(INTERVAL 5 MINUTE, dttm) - to_minutes(unnest([0, 5])) AS window_start
    FROM event_data JOIN mess USING (messlow)
    WHERE dttm >= TIMESTAMP '2017-01-01' AND messlow BETWEEN 0 AND 255 AND alarmmess = 'Канал потерян'
      AND grp <> 0 AND mdm IS NOT NULL
)
GROUP BY ALL
HAVING cells >= 5
