-- Runs of ids missing from the archive, with those that extracts delivered.
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, count(DISTINCT f.eventid) AS recovered_ids
FROM (SELECT eventid + 1 AS gap_start, lead(eventid) OVER (ORDER BY eventid) - 1 AS gap_end
      FROM event_data QUALIFY gap_end >= gap_start)
LEFT JOIN event_feed f ON f.eventid BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
