WITH landing AS (
    SELECT * FROM sdmx_series WHERE TRUE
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
)
SELECT * FROM flat
