SELECT 'null_value' AS "check", count(*) FILTER (WHERE value IS NULL) AS n FROM indicator_values
UNION ALL SELECT 'nan_value', count(*) FILTER (WHERE isnan(value)) FROM indicator_values
UNION ALL SELECT 'non_positive', count(*) FILTER (WHERE value <= 0 AND NOT isnan(value)) FROM indicator_values
UNION ALL SELECT 'unknown_indicator', count(*) FILTER (WHERE indicator_id NOT IN (SELECT id FROM indicator_catalog)) FROM indicator_values
UNION ALL SELECT 'unknown_economy', count(*) FILTER (WHERE country_id NOT IN (SELECT iso2code FROM economies)) FROM indicator_values
UNION ALL SELECT 'name_mismatch', count(*) FILTER (
    WHERE country_id IN (SELECT iso2code FROM economies)
      AND NOT EXISTS (SELECT 1 FROM economies e WHERE e.iso2code = v.country_id AND e.name = v.country_value))
    FROM indicator_values v
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM indicator_values) - (SELECT count(*) FROM (SELECT DISTINCT * FROM indicator_values))
