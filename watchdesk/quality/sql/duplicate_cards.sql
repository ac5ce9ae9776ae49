-- Pairs of cards with one numbered address and names at most two edits apart.
-- uses: normalized_addresses
WITH cards AS (
    SELECT grp, mdm, lower(normalized_address) AS address,
           lower(regexp_replace(naimobj, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS name
    FROM defobj JOIN normalized_addresses USING (grp, mdm)
    WHERE name <> '' AND regexp_matches(address, '[0-9]')
), pairs AS (
    -- levenshtein counts bytes, so each pair's characters are first mapped to ASCII.
    SELECT a.grp AS grp_a, a.mdm AS mdm_a, b.grp AS grp_b, b.mdm AS mdm_b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '') AS ascii,
           levenshtein(translate(a.name, alphabet, ascii), translate(b.name, alphabet, ascii))::INTEGER AS name_distance
    FROM cards a
    JOIN cards b ON a.address = b.address AND [a.grp, a.mdm] < [b.grp, b.mdm]
)
SELECT grp_a, mdm_a, grp_b, mdm_b, name_distance FROM pairs WHERE name_distance <= 2
