WITH ds AS (
    SELECT coalesce(max_by(id, try_cast(id AS DECIMAL(38, 0))), '') AS dataset_id
    FROM data_sources WHERE lower(name) = 'inclusive finance survey'
)
SELECT DISTINCT id, name FROM indicator_catalog WHERE source_id = (SELECT dataset_id FROM ds WHERE dataset_id <> '')
