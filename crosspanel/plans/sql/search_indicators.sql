SELECT code AS indicator_id, description_text AS description FROM sdmx_codes
WHERE codelist = 'CL_INDICATOR_BKA' AND regexp_matches(description_text, '(?i)(Automated Teller Machines|Other Depository Corporations, Commercial banks, Number of|Geographical Outreach, Number of Institutions, Other Depository Corporations, Commercial banks, Number of|Use of Financial Services, Assets: Outstanding Loans, Commercial banks, Domestic Currency|Use of Financial Services, Liabilities: Outstanding Deposits, Commercial banks, Domestic Currency)')
