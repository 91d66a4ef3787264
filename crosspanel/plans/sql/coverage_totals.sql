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
), economy AS (
    SELECT id, iso2code, region_value AS region, incomelevel_value AS income_group FROM economies WHERE length(capitalcity) > 0
), value_of AS (
    SELECT e.id, k.year FROM known k JOIN economy e ON e.iso2code = k.country_id
), panel AS (
    SELECT e.id, e.region, e.income_group, y.year,
           (SELECT count(*) FROM value_of v WHERE v.id = e.id AND v.year = y.year) AS n
    FROM economy e, (SELECT DISTINCT year FROM value_of) y
)
SELECT region, income_group, year,
       grouping(region) = 1 AS all_regions, grouping(income_group) = 1 AS all_income_groups, grouping(year) = 1 AS all_years,
       count(DISTINCT id) AS economies, count(DISTINCT CASE WHEN n > 0 THEN id END) AS reporting, CAST(sum(n) AS BIGINT) AS "values"
FROM panel
GROUP BY CUBE (region, income_group, year)
HAVING count(*) > 0
