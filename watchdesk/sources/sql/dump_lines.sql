-- Every dump line with its status and, if it is good, its twelve fields.
WITH decoded AS (
    SELECT line_id, dumped_at, raw_line,
           list_transform(regexp_extract_all(hex(raw_line), '..'), lambda h: ('0x' || h)::INTEGER) AS bytes,
           CASE WHEN charset IS DISTINCT FROM 'WIN1251' THEN try(decode(raw_line))
                WHEN NOT list_contains(bytes, 152) THEN array_to_string(list_transform(bytes, lambda b:
                    CASE WHEN b < 128 THEN chr(b)
                         WHEN b >= 192 THEN chr(b + 848)
                         -- Windows-1251 from 0x80 to 0xBF.
                         ELSE ('ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—?™љ›њќћџ' || chr(160) || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173)
                               || '®Ї°±Ііґµ¶·ё№є»јЅѕї')[b - 127] END), '') END AS line
    FROM defobj_dump
), judged AS (
    SELECT line_id, dumped_at,
           CASE WHEN coalesce(octet_length(raw_line), 0) = 0 THEN 'empty'
                WHEN line IS NULL THEN 'bad_encoding'
                WHEN len(string_split(line, '|')) <> 12 THEN 'bad_fields'
                ELSE 'ok' END AS line_status,
           CASE WHEN line_status = 'ok' THEN list_transform(string_split(line, '|'), lambda x: nullif(x, '')) END AS f
    FROM decoded
)
SELECT line_id, dumped_at, line_status, f[1] AS grp, f[2] AS mdm, f[3] AS naimobj, f[4] AS adrobj, f[5] AS kodorg,
       f[6] AS kateg, f[7] AS tipobj, f[8] AS guard, f[9] AS blkhardware, f[10] AS created, f[11] AS datazakl,
       f[12] AS ndog
FROM judged
