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
),
codes AS (
    SELECT DISTINCT code, description_text FROM sdmx_codes
    WHERE codelist = 'CL_INDICATOR_BKA' AND regexp_matches(description_text, '(?i)(Automated Teller Machines|Other Depository Corporations, Commercial banks, Number of|Geographical Outreach, Number of Institutions, Other Depository Corporations, Commercial banks, Number of|Use of Financial Services, Assets: Outstanding Loans, Commercial banks, Domestic Currency|Use of Financial Services, Liabilities: Outstanding Deposits, Commercial banks, Domestic Currency)')
),
landing AS (
    SELECT * FROM sdmx_series WHERE freq = 'A' AND indicator IN (SELECT code FROM codes)
    QUALIFY row_number() OVER (PARTITION BY freq, ref_area, indicator ORDER BY retrieved_at DESC, request_id DESC) = 1
),
obs AS (
    SELECT freq, ref_area, indicator, i AS pos, obs_time_period[i] AS time_period, obs_value[i] AS obs_value
    FROM landing, LATERAL (SELECT unnest(range(1, greatest(len(obs_time_period), len(obs_value)) + 1)) AS i)
    WHERE obs_value IS NOT NULL AND obs_time_period IS NOT NULL
),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(trim(obs_value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(obs_value) AS DOUBLE) END AS v
    FROM obs
),
flat AS (
    SELECT freq, ref_area, indicator, time_period, arg_max(v, pos) AS value
    FROM parsed WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4
),
sdmx_panel AS (
    SELECT f.ref_area, CAST(substr(f.time_period, 1, 4) AS INTEGER) AS year, c.description_text AS description,
           sum(f.value) AS value
    FROM flat f JOIN codes c ON f.indicator = c.code
    WHERE CAST(substr(f.time_period, 1, 4) AS INTEGER) BETWEEN 2017 AND 2018
    GROUP BY 1, 2, 3
),
s AS (
    SELECT date AS year, country_name, indicator_name, value FROM survey_panel
    WHERE date IN (2017) AND country_name IN (SELECT name FROM economies)
),
d AS (
    SELECT p.year, e.name AS country_name, p.description AS indicator_name, max(p.value) AS value
    FROM sdmx_panel p JOIN economies e ON p.ref_area = e.iso2code
    WHERE p.year IN (2017) GROUP BY 1, 2, 3
),
trec AS (
    SELECT DISTINCT country_id, country_value, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           retrieved_at
    FROM indicator_values WHERE indicator_id = 'dv.gdp.pcap.ppk' AND date IN ('2017')
),
tcur AS (
    SELECT * FROM trec QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY country_id, date)
),
t AS (
    SELECT CAST(date AS INTEGER) AS year, country_value AS country_name, max(value) AS gdp_per_capita
    FROM tcur WHERE value IS NOT NULL GROUP BY 1, 2
),
keep AS (
    SELECT t.year, t.country_name, t.gdp_per_capita FROM t
    WHERE EXISTS (SELECT 1 FROM s WHERE s.year = t.year AND s.country_name = t.country_name)
      AND EXISTS (SELECT 1 FROM d WHERE d.year = t.year AND d.country_name = t.country_name)
),
waves AS (
    SELECT k.year, k.country_name, 'survey' AS source, s.indicator_name, s.value, k.gdp_per_capita
    FROM s JOIN keep k ON s.year = k.year AND s.country_name = k.country_name
    UNION ALL
    SELECT k.year, k.country_name, 'sdmx' AS source, d.indicator_name, d.value, k.gdp_per_capita
    FROM d JOIN keep k ON d.year = k.year AND d.country_name = k.country_name
),
cs AS (SELECT country_name, source, indicator_name, value, gdp_per_capita FROM waves)
SELECT s.iso_a3, s.continent, e.name AS country_name, e.name IS NOT NULL AS has_data, s.geometry
FROM world_shapes s
LEFT JOIN (SELECT id, name FROM economies WHERE name IN (SELECT country_name FROM cs)) e ON e.id = s.iso_a3
