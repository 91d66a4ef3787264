WITH dataset AS (
    SELECT id FROM data_sources WHERE lower(name) = 'inclusive finance survey'
    ORDER BY TRY_CAST(id AS DECIMAL(38, 0)) DESC LIMIT 1
), latest AS (
    SELECT indicator_id, country_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM indicator_values
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, date
                               ORDER BY retrieved_at DESC, country_value DESC,
                                        CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) = 1
), known AS (
    SELECT indicator_id, country_id, CAST(date AS INTEGER) AS year, value FROM latest
    WHERE value IS NOT NULL
      AND indicator_id IN (SELECT id FROM indicator_catalog WHERE source_id = (SELECT id FROM dataset))
), span AS (
    SELECT indicator_id, country_id, unnest(range(min(year), max(year) + 1)) AS year
    FROM known GROUP BY indicator_id, country_id
)
SELECT s.indicator_id, s.country_id, CAST(s.year AS INTEGER) AS year,
       CASE WHEN b.year = s.year THEN b.value
            ELSE b.value + (a.value - b.value) * (s.year - b.year) / (a.year - b.year) END AS value,
       b.year <> s.year AS interpolated
FROM span s
ASOF JOIN known b ON b.indicator_id = s.indicator_id AND b.country_id = s.country_id AND b.year <= s.year
ASOF JOIN known a ON a.indicator_id = s.indicator_id AND a.country_id = s.country_id AND a.year >= s.year
