SELECT id, iso2code, name, capitalcity, incomelevel_value AS income_group, region_value AS region_name
FROM economies WHERE length(capitalcity) > 0
