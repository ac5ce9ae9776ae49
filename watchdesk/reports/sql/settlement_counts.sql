-- Objects per settlement of the masked address.
-- uses: dim_objects
SELECT string_split(address, ',')[1] AS settlement, count(*) AS objects FROM dim_objects GROUP BY ALL
