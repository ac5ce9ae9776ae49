-- Every source alarm, of any year, with its pseudonymous id.
SELECT *,
       CASE WHEN grp IS NULL OR mdm IS NULL THEN 'unknown_id'
            WHEN grp = 0 THEN 'system_id'
            ELSE left(sha256(grp || '-' || mdm), 8) END AS object_id_anon
FROM alarm
