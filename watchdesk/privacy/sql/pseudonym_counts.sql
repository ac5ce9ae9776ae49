-- Rows and raw keys per table and id.
-- uses: keyed_rows
SELECT source_table, object_id_anon, count(*) AS row_count, count(DISTINCT [grp, mdm]) AS raw_keys
FROM keyed_rows
GROUP BY ALL
