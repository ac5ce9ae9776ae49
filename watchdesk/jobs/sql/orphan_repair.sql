-- Orphans per month before and after the dumped cards are taken into account.
-- uses: raw_events, valid_dump_cards
SELECT month_key, count(*) AS events, count(*) FILTER (NOT has_object_ref) AS orphans_before,
       count(*) FILTER (NOT has_object_ref AND NOT dumped) AS orphans_after,
       count(DISTINCT object_id_anon) FILTER (NOT has_object_ref AND dumped) AS adopted_objects
FROM (SELECT *, object_id_anon IN (SELECT object_id_anon FROM valid_dump_cards) AS dumped FROM raw_events)
GROUP BY month_key
