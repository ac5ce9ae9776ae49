-- Each card's address with letters, spacing and prefix repaired.
SELECT grp, mdm, trim(regexp_replace(spaced, '(?i)^(с|пос|г|д|ст|х)\.? ?', '\1. '), ' ') AS normalized_address
FROM (
    SELECT grp, mdm,
           regexp_replace(adrobj, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS stripped,
           replace(replace(stripped, 'c.', 'с.'), 'C.', 'С.') AS cyrillic,
           regexp_replace(cyrillic, '[\s\p{Z}\x0b\x1c-\x1f\x85]*([.,:;])[\s\p{Z}\x0b\x1c-\x1f\x85]*', '\1 ', 'g') AS marked,
           regexp_replace(marked, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g') AS spaced
    FROM defobj
)
