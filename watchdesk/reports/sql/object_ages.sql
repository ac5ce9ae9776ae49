-- Objects by the completed years of their card on 1 January 2020.
-- uses: dim_objects
SELECT CASE WHEN created_date <= TIMESTAMP '2020-01-01'
            THEN date_sub('year', created_date, TIMESTAMP '2020-01-01')::INTEGER END AS age_years,
       count(*) AS objects
FROM dim_objects
GROUP BY ALL
