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
sv AS (
    SELECT country_name, count(DISTINCT indicator_name) AS survey_values FROM survey_panel
    WHERE date = 2017 AND country_name IN (SELECT name FROM economies) GROUP BY 1
),
dv AS (
    SELECT e.name AS country_name, count(DISTINCT p.description) AS sdmx_values
    FROM sdmx_panel p JOIN economies e ON p.ref_area = e.iso2code WHERE p.year = 2017 GROUP BY 1
),
merged AS (SELECT country_name, survey_values, sdmx_values FROM sv JOIN dv USING (country_name)),
latest AS (
    SELECT indicator_id, country_id, date, country_value AS country_name,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, retrieved_at
    FROM indicator_values
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, date
                               ORDER BY retrieved_at DESC, country_value DESC, value DESC NULLS LAST) = 1
)
SELECT m.country_name, max(l.value) AS gdp_per_capita
FROM merged m JOIN latest l ON l.country_name = m.country_name
WHERE l.indicator_id = 'dv.gdp.pcap.ppk' AND l.date = '2017' AND l.value IS NOT NULL
GROUP BY 1
