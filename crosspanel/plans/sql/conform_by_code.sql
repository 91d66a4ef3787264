WITH codes AS (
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
)
SELECT e.name AS country_name, p.year, p.description, p.value
FROM sdmx_panel p JOIN economies e ON p.ref_area = e.iso2code
