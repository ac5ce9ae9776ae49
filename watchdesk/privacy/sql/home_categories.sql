-- The codes of residential categories.
SELECT kod
FROM sp_property
WHERE lower(trim(regexp_replace(property, '[\s\p{Z}\x0b\x1c-\x1f\x85]', ' ', 'g'), ' ')) IN ('квартира', 'мхиг')
