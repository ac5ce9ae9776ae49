-- How the latest extracted version of each event differs from the archive.
WITH newest AS (
    SELECT DISTINCT *, count(DISTINCT extracted_at) OVER (PARTITION BY eventid) AS versions
    FROM event_feed
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY eventid)
)
SELECT f.eventid AS event_id, extracted_at, versions,
       CASE WHEN a.eventid IS NULL AND f.eventid < (SELECT max(eventid) FROM event_data) THEN 'late'
            WHEN a.eventid IS NULL THEN 'new'
            WHEN a.dttm IS NOT DISTINCT FROM f.dttm AND a.grp IS NOT DISTINCT FROM f.grp
                 AND a.mdm IS NOT DISTINCT FROM f.mdm AND a.messlow IS NOT DISTINCT FROM f.messlow THEN 'same'
            WHEN date_trunc('month', a.dttm) <> date_trunc('month', f.dttm) THEN 'moved'
            ELSE 'edited' END AS change_kind
FROM newest f
LEFT JOIN event_data a ON a.eventid = f.eventid
