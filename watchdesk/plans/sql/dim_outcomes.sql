-- The alarm outcome dimension.
SELECT kod AS result_code, o.otvet AS result_description, TIMESTAMP '2020-01-01' AS loaded_at FROM otvet o
