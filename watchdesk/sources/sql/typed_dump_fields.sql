-- The numbers and dates of the good dump lines.
-- uses: dump_lines
WITH texts AS (
    SELECT line_id,
           list_transform([kodorg, kateg, guard, blkhardware], lambda x: trim(x, ' ')) AS numbers,
           list_transform([created, datazakl], lambda x: trim(x, ' ')) AS dates
    FROM dump_lines
    WHERE line_status = 'ok'
), typed AS (
    SELECT line_id,
           len(list_filter(numbers, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) AS numeric_fields,
           list_transform(numbers, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.0*)?')
                                                  THEN try_cast(split_part(x, '.', 1) AS BIGINT)
                                                  WHEN regexp_full_match(x, '[+-]?\.0+') THEN 0 END) AS whole,
           list_transform(whole, lambda n, i: CASE WHEN n >= 0 AND (i = 1 OR n <= 255) THEN n END) AS fit,
           list_transform(dates, lambda x:
               CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d\.\d\d\.\d{4}')
                         AND NOT contains(x, '0000')
                    THEN try_strptime(x, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d.%m.%Y']) END) AS times
    FROM texts
)
SELECT line_id, fit[1] AS client_id, fit[2]::SMALLINT AS kateg_code, fit[3]::SMALLINT AS guard_code,
       fit[4]::SMALLINT AS hardware_code, times[1] AS created_date, times[2]::DATE AS contract_date,
       (numeric_fields - list_count(fit))::INTEGER AS unfit_numbers
FROM typed
