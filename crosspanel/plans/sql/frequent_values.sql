WITH latest AS (
    SELECT indicator_id, country_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM indicator_values
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, date
                               ORDER BY retrieved_at DESC, country_value DESC,
                                        CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) = 1
), counted AS (
    SELECT indicator_id, date, value + 0.0 AS value, count(*) AS economies
    FROM latest WHERE value IS NOT NULL GROUP BY indicator_id, date, value + 0.0
), shared AS (
    SELECT *, CAST(sum(economies) OVER (PARTITION BY indicator_id, date) AS BIGINT) AS reporting FROM counted
)
SELECT * FROM shared WHERE economies >= 2 AND economies >= 0.001 * reporting
