SELECT CAST(u.position AS INTEGER) AS position, u.dimension, u.codelist,
       coalesce(l.listed_codes, 0) AS listed_codes, count(*) AS used_codes,
       count(*) FILTER (WHERE c.code IS NULL) AS unknown_codes
FROM (
    SELECT DISTINCT 1 AS position, 'FREQ' AS dimension, 'CL_FREQ' AS codelist, freq AS code FROM sdmx_series
    UNION SELECT DISTINCT 2, 'REF_AREA', 'CL_AREA_BKA', ref_area FROM sdmx_series
    UNION SELECT DISTINCT 3, 'INDICATOR', 'CL_INDICATOR_BKA', indicator FROM sdmx_series
) u
LEFT JOIN (SELECT DISTINCT codelist, code FROM sdmx_codes) c ON c.codelist = u.codelist AND c.code = u.code
LEFT JOIN (SELECT codelist, count(*) AS listed_codes FROM (SELECT DISTINCT codelist, code FROM sdmx_codes) GROUP BY 1) l
  ON l.codelist = u.codelist
GROUP BY 1, 2, 3, 4
