-- The good dump lines with their pseudonymous ids.
-- uses: dump_lines
SELECT *,
       if(regexp_full_match(grp, ' *[+-]?[0-9]+ *'), trim(grp, ' ')::BIGNUM::VARCHAR, '-1') AS group_no,
       CASE WHEN grp IS NULL OR mdm IS NULL THEN 'unknown_id'
            WHEN group_no IN ('0', '-0') THEN 'system_id'
            ELSE left(sha256(group_no || '-' || mdm), 8) END AS object_id_anon
FROM dump_lines
WHERE line_status = 'ok'
