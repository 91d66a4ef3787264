SELECT request_id, freq, ref_area, indicator, NULL::VARCHAR AS time_period, NULL::VARCHAR AS obs_value,
       'no observations' AS reason
FROM sdmx_series WHERE obs_value IS NULL AND obs_time_period IS NULL
UNION ALL
SELECT request_id, freq, ref_area, indicator, time_period, obs_value,
       CASE WHEN obs_value IS NULL THEN 'missing value' ELSE 'not a number' END AS reason
FROM (
    SELECT request_id, freq, ref_area, indicator, obs_time_period[i] AS time_period, obs_value[i] AS obs_value
    FROM sdmx_series, LATERAL (SELECT unnest(range(1, greatest(len(obs_time_period), len(obs_value)) + 1)) AS i)
    WHERE obs_value IS NOT NULL OR obs_time_period IS NOT NULL
) o
WHERE obs_value IS NULL OR NOT regexp_matches(trim(obs_value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
