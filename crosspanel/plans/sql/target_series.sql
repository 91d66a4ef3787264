WITH latest AS (
    SELECT indicator_id, country_id, date, country_value AS country_name,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, retrieved_at
    FROM indicator_values
    QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, date
                               ORDER BY retrieved_at DESC, country_value DESC, value DESC NULLS LAST) = 1
)
SELECT country_id AS country_code, country_name, value FROM latest
WHERE indicator_id = 'dv.gdp.pcap.ppk' AND date = '2017'
