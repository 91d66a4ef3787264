WITH ds AS (
    SELECT coalesce(max_by(id, try_cast(id AS DECIMAL(38, 0))), '') AS dataset_id
    FROM data_sources WHERE lower(name) = 'inclusive finance survey'
), phrases(comparison, factor, phrase) AS (
    VALUES ('gender', 1, ', men'), ('gender', -1, ', women'),
           ('income', 1, ', richest 60% by income'), ('income', -1, ', poorest 40% by income'),
           ('age', 1, ', ages 25+'), ('age', -1, ', ages 15-24')
), named AS (
    SELECT DISTINCT c.id, comparison, factor,
           CASE WHEN contains(c.name, phrase || ' (') THEN replace(c.name, phrase || ' (', ' (')
                ELSE left(c.name, length(c.name) - length(phrase)) END AS measure
    FROM indicator_catalog c JOIN phrases ON contains(c.name, phrase || ' (') OR ends_with(c.name, phrase)
    WHERE source_id = (SELECT dataset_id FROM ds WHERE dataset_id <> '')
), latest AS (
    SELECT indicator_id, country_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM indicator_values
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, date
                               ORDER BY retrieved_at DESC, country_value DESC, value DESC NULLS LAST) = 1
), sides AS (
    SELECT e.id AS economy_id, try_cast(l.date AS INTEGER) AS year, comparison, measure, factor, max(l.value) AS value
    FROM latest l JOIN named n ON n.id = l.indicator_id JOIN economies e ON e.iso2code = l.country_id
    WHERE l.value IS NOT NULL AND e.capitalcity <> '' AND contains(measure, '%')
    GROUP BY ALL
), gaps AS (
    SELECT economy_id, year, comparison, measure, sum(factor * value) AS gap
    FROM sides GROUP BY ALL HAVING count(*) = 2
)
SELECT *, lag(year) OVER w AS earlier_year, gap - lag(gap) OVER w AS change
FROM gaps WINDOW w AS (PARTITION BY economy_id, comparison, measure ORDER BY year)
