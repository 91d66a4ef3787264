SELECT code AS indicator_id, description_text AS description FROM sdmx_codes WHERE codelist = 'CL_INDICATOR_BKA'
