SELECT name AS country_name, incomelevel_value AS income_group, incomelevel_id AS income_id FROM economies
