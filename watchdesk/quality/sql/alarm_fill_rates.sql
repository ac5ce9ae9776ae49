-- The share of alarms with a value in each column.
-- uses: raw_alarms
SELECT column_name, filled, total, filled / nullif(total, 0) AS fill_rate
FROM (
    UNPIVOT (SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (loaded_at, month_key))) FROM raw_alarms)
    ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE filled
)
