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
cs AS (SELECT country_name, source, indicator_name, value, gdp_per_capita FROM waves),
fam(family, family_order) AS (VALUES ('Account', 0), ('Financial institution account', 1), ('No account', 2), ('Used the internet', 3), ('Geographical Outreach', 4), ('Use of Financial Services', 5)),
members AS (
    SELECT f.family, c.indicator_name, c.value, c.country_name
    FROM cs c JOIN fam f ON regexp_matches(c.indicator_name, f.family)
),
medians AS (
    SELECT family, indicator_name, median(value) AS median
    FROM members WHERE value IS NOT NULL GROUP BY 1, 2
),
reps AS (
    SELECT family, indicator_name, median FROM medians
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY median DESC, indicator_name) = 1
),
names AS (SELECT DISTINCT country_name FROM cs),
repvals AS (
    SELECT c.country_name, r.family, max(c.value) AS value
    FROM cs c JOIN reps r ON c.indicator_name = r.indicator_name GROUP BY 1, 2
),
means AS (SELECT family, avg(value) AS mean FROM repvals GROUP BY 1),
imputed AS (
    SELECT n.country_name, f.family, v.value AS raw, coalesce(v.value, m.mean) AS imputed
    FROM names n CROSS JOIN fam f
    LEFT JOIN repvals v ON v.country_name = n.country_name AND v.family = f.family
    LEFT JOIN means m ON m.family = f.family
),
logged AS (
    SELECT i.country_name, i.family,
           CASE WHEN contains(r.indicator_name, '%') THEN i.imputed
                WHEN i.imputed > 0 THEN ln(i.imputed) END AS feature
    FROM imputed i JOIN reps r ON r.family = i.family
),
wide AS (
    SELECT country_name,
           max(CASE WHEN family = 'Account' THEN feature END) AS account,
           max(CASE WHEN family = 'Financial institution account' THEN feature END) AS financial_institution_account,
           max(CASE WHEN family = 'No account' THEN feature END) AS no_account,
           max(CASE WHEN family = 'Used the internet' THEN feature END) AS used_the_internet,
           max(CASE WHEN family = 'Geographical Outreach' THEN feature END) AS geographical_outreach,
           max(CASE WHEN family = 'Use of Financial Services' THEN feature END) AS use_of_financial_services
    FROM logged GROUP BY 1
),
tgt AS (
    SELECT country_name, CASE WHEN max(gdp_per_capita) > 0 THEN ln(max(gdp_per_capita)) END AS log_gdp_per_capita
    FROM cs GROUP BY 1
),
features AS (
    SELECT w.country_name, e.incomelevel_value AS income_group, w.account, w.financial_institution_account, w.no_account, w.used_the_internet, w.geographical_outreach, w.use_of_financial_services,
           t.log_gdp_per_capita
    FROM wide w JOIN tgt t USING (country_name) LEFT JOIN economies e ON e.name = w.country_name
),
model_rows AS (
    SELECT DISTINCT country_name, account, financial_institution_account, no_account, used_the_internet, geographical_outreach, use_of_financial_services, log_gdp_per_capita FROM features
    WHERE account IS NOT NULL AND financial_institution_account IS NOT NULL AND no_account IS NOT NULL AND used_the_internet IS NOT NULL AND geographical_outreach IS NOT NULL AND use_of_financial_services IS NOT NULL AND log_gdp_per_capita IS NOT NULL
),
long AS (
    SELECT 'account' AS variable, income_group, CAST(account AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND account IS NOT NULL
    UNION ALL SELECT 'financial_institution_account' AS variable, income_group, CAST(financial_institution_account AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND financial_institution_account IS NOT NULL
    UNION ALL SELECT 'no_account' AS variable, income_group, CAST(no_account AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND no_account IS NOT NULL
    UNION ALL SELECT 'used_the_internet' AS variable, income_group, CAST(used_the_internet AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND used_the_internet IS NOT NULL
    UNION ALL SELECT 'geographical_outreach' AS variable, income_group, CAST(geographical_outreach AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND geographical_outreach IS NOT NULL
    UNION ALL SELECT 'use_of_financial_services' AS variable, income_group, CAST(use_of_financial_services AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND use_of_financial_services IS NOT NULL
    UNION ALL SELECT 'log_gdp_per_capita' AS variable, income_group, CAST(log_gdp_per_capita AS DOUBLE) AS x FROM features WHERE income_group IS NOT NULL AND log_gdp_per_capita IS NOT NULL
)
SELECT p.variable, p.income_group, CAST(g.i AS INTEGER) AS point_index,
       p.lo + g.i * p.step AS x,
       sum(exp(-0.5 * pow((p.lo + g.i * p.step - l.x) / p.h, 2)) / sqrt(2 * pi())) / (p.n * p.h) AS density
FROM (
    SELECT variable, income_group, n, h, mn - 3 * h AS lo, (mx - mn + 6 * h) / 199 AS step
    FROM (
        SELECT variable, income_group, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx
        FROM long GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(x) > 0
    )
) p
CROSS JOIN range(0, 200) g(i)
JOIN long l ON l.variable = p.variable AND l.income_group = p.income_group
GROUP BY p.variable, p.income_group, g.i, p.lo, p.step, p.n, p.h
