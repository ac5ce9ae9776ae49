-- The object dimension.
-- uses: card_keys, masked_names, masked_addresses
WITH cards AS (
    SELECT *, CASE WHEN regexp_full_match(blkhardware, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                   THEN trim(blkhardware, ' ')::DOUBLE END AS hardware
    FROM card_keys
)
SELECT object_id_anon, n.object_name, a.address, kodorg AS client_id,
       kateg::SMALLINT AS kateg_code, p.property AS kateg_name, tipobj AS tipoobj,
       guard::SMALLINT AS guard_code, s.status AS status_name,
       hardware::SMALLINT AS hardware_code, h.descr AS hardware_name,
       created::TIMESTAMP AS created_date, datazakl AS contract_date, ndog AS contract_number,
       TIMESTAMP '2020-01-01' AS loaded_at
FROM cards c
JOIN masked_names n USING (grp, mdm)
JOIN masked_addresses a USING (grp, mdm)
LEFT JOIN sp_property p ON p.kod = c.kateg
LEFT JOIN sp_status s ON s.kod = c.guard
LEFT JOIN sp_blkhard h ON h.blkhardware = c.blkhardware
WHERE kodorg >= 0 AND kateg BETWEEN 0 AND 255 AND guard BETWEEN 0 AND 255 AND created IS NOT NULL
  AND (hardware IS NULL OR hardware BETWEEN 0 AND 255 AND hardware = floor(hardware))
QUALIFY row_number() OVER (PARTITION BY object_id_anon ORDER BY grp DESC, mdm DESC) = 1
