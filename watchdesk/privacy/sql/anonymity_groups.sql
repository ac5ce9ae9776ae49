-- Masked people who share a published name, address and category.
-- uses: dim_objects
SELECT object_name, address, kateg_name, count(*) AS objects, count(DISTINCT client_id) AS client_count,
       count(*) < 5 AS at_risk
FROM dim_objects
WHERE object_name IN ('Частное лицо', 'Физическое лицо', 'ИП')
GROUP BY ALL
