-- Alarms per outcome.
-- uses: raw_alarms, dim_outcomes
SELECT result_code, result_description, count(*) AS alarms
FROM raw_alarms LEFT JOIN dim_outcomes USING (result_code)
GROUP BY ALL
