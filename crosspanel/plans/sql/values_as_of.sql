WITH landed AS (
    SELECT DISTINCT request_id, freq, ref_area, indicator, retrieved_at AS landed_at FROM sdmx_series
), known AS (
    SELECT l.*, v.value, v.retrieved_at, v.country_value
    FROM landed l LEFT JOIN (
        SELECT country_id, country_value, retrieved_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
        FROM indicator_values WHERE indicator_id = 'dv.gdp.pcap.ppk' AND date = '2017'
    ) v ON v.country_id = l.ref_area AND v.retrieved_at <= l.landed_at
)
SELECT request_id, freq, ref_area, indicator, landed_at, value, retrieved_at AS value_landed_at
FROM known
QUALIFY row_number() OVER (PARTITION BY request_id, freq, ref_area, indicator, landed_at
                           ORDER BY retrieved_at DESC NULLS LAST, country_value DESC, value DESC NULLS LAST) = 1
