-- Published objects in which personal data may have survived.
-- uses: dim_objects
SELECT object_id_anon, object_name, address,
       coalesce(regexp_matches(object_name, '[А-ЯЁ]\.[\s\p{Z}\x0b\x1c-\x1f\x85]*[А-ЯЁ]\.'), false) AS initials_left,
       coalesce(regexp_matches(address, '[0-9]'), false) AS number_left,
       kateg_name IS NULL AS category_unknown
FROM dim_objects
WHERE initials_left OR number_left OR category_unknown
