-- Each card's settlement, and its street without the house number.
-- uses: normalized_addresses
SELECT grp, mdm, trim(halves.before, ' ') AS settlement,
       nullif(rtrim(regexp_replace(split_part(trim(halves.after_comma || halves.from_marker, ' '), ',', 1),
                                   '([А-Яа-яЁё]) *[\p{Nd}()"''«»/\\].*', '\1'), '. '), '') AS street
FROM (
    SELECT grp, mdm,
           regexp_extract(nullif(normalized_address, ''), '^(.*?)(?:,(.*)| ((?:ул|пер|пр|бул|ш|пл|наб|кв)\..*))?$',
                          ['before', 'after_comma', 'from_marker']) AS halves
    FROM normalized_addresses
)
