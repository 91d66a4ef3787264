WITH cleaned AS (
  SELECT indicator_id, country_id, date, retrieved_at, country_value,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_values
),
landed AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (
    PARTITION BY indicator_id, country_id, date, retrieved_at ORDER BY country_value DESC, value DESC NULLS LAST
  ) = 1
),
steps AS (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS step
  FROM landed
  WINDOW w AS (PARTITION BY indicator_id, country_id, date ORDER BY retrieved_at)
)
SELECT indicator_id, country_id, date, retrieved_at AS revised_at, old_value, value AS new_value,
       CASE WHEN old_value <> 0 THEN (value - old_value) / old_value END AS relative_change
FROM steps
WHERE step > 1 AND old_value IS DISTINCT FROM value
