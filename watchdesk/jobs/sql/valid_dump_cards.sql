-- The dump lines that a reload accepts, with their ids.
-- uses: dump_line_keys, typed_dump_fields
SELECT *
FROM dump_line_keys JOIN typed_dump_fields USING (line_id)
WHERE unfit_numbers = 0 AND client_id IS NOT NULL AND kateg_code IS NOT NULL AND guard_code IS NOT NULL
  AND created_date IS NOT NULL
