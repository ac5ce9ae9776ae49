-- Each month's ten objects with the most alarms that needed no crew.
-- uses: object_alarms
SELECT month_key, (row_number() OVER (PARTITION BY month_key ORDER BY undispatched DESC, object_id_anon))::INTEGER AS rank_no,
       object_id_anon, undispatched, alarms
FROM (
    SELECT month_key, object_id_anon, count(*) AS alarms,
           count(*) FILTER (dispatched_at IS NULL AND arrived_at IS NULL) AS undispatched
    FROM object_alarms
    GROUP BY ALL
)
WHERE undispatched > 0
QUALIFY rank_no <= 10
