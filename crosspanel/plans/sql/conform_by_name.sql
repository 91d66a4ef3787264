WITH ds AS (
    SELECT coalesce(max_by(id, try_cast(id AS DECIMAL(38, 0))), '') AS dataset_id
    FROM data_sources WHERE lower(name) = 'inclusive finance survey'
),
ids AS (SELECT DISTINCT id FROM indicator_catalog WHERE source_id = (SELECT dataset_id FROM ds WHERE dataset_id <> '')),
rec AS (
    SELECT DISTINCT indicator_id, indicator_value, country_id, country_value, date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, retrieved_at
    FROM indicator_values WHERE indicator_id IN (SELECT id FROM ids)
),
cur AS (
    SELECT * FROM rec
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY indicator_id, country_id, date)
),
survey_panel AS (
    SELECT country_value AS country_name, CAST(date AS INTEGER) AS date, indicator_value AS indicator_name,
           max(value) AS value
    FROM cur WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM survey_panel WHERE country_name IN (SELECT name FROM economies)
