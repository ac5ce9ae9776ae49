-- Each card's published name.
-- uses: name_flags, home_categories
SELECT grp, mdm,
       CASE WHEN coalesce(stripped, '') = '' THEN NULL
            WHEN kateg IN (SELECT kod FROM home_categories) THEN 'Частное лицо'
            WHEN contains(lower(stripped), 'ип') OR has_person AND has_business THEN 'ИП'
            WHEN has_person THEN 'Физическое лицо'
            ELSE stripped END AS object_name
FROM (SELECT *, regexp_replace(naimobj, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS stripped
      FROM defobj)
JOIN name_flags USING (grp, mdm)
