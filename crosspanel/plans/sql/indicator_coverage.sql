WITH latest AS (
    SELECT indicator_id, country_id, date, country_value AS country_name,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, retrieved_at
    FROM indicator_values
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, date
                               ORDER BY retrieved_at DESC, country_value DESC, value DESC NULLS LAST) = 1
)
SELECT indicator_id, date, count(*) AS records, count(value) AS with_value,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN country_id END) AS economies
FROM latest GROUP BY 1, 2
