"""Default parameters of the analysis.

These are the settings of the original study: the survey dataset that holds
the financial-inclusion indicators, the SDMX search terms that pick the
access-to-finance series, the six indicator families used as features, the
target series and the analysis year.  Every job takes them as arguments; these
values are only the defaults.
"""

# Name of the survey dataset in the dataset catalogue (compared lower-cased).
SURVEY_DATASET = "inclusive finance survey"

# Target series: GDP per person, PPP.
TARGET_INDICATOR = "dv.gdp.pcap.ppk"

# Year of the cross-section.
ANALYSIS_YEAR = 2017

# Survey waves.
SURVEY_YEARS = (2011, 2014, 2017)

# SDMX code list that holds indicator codes and descriptions.
INDICATOR_CODELIST = "CL_INDICATOR_BKA"

# Search terms for SDMX indicator descriptions; each is an unescaped regular
# expression, matched ignoring case.
SDMX_TERMS = (
    "Automated Teller Machines",
    "Other Depository Corporations, Commercial banks, Number of",
    "Geographical Outreach, Number of Institutions, Other Depository Corporations, Commercial banks, Number of",
    "Use of Financial Services, Assets: Outstanding Loans, Commercial banks, Domestic Currency",
    "Use of Financial Services, Liabilities: Outstanding Deposits, Commercial banks, Domestic Currency",
)

# SDMX frequency and year range of the observations that are loaded.
SDMX_FREQ = "A"
SDMX_FIRST_YEAR = 2017
SDMX_LAST_YEAR = 2018

# Indicator families, in feature order; an indicator belongs to a family when
# its name contains the family text as a case-sensitive regular expression.
FAMILIES = (
    "Account",
    "Financial institution account",
    "No account",
    "Used the internet",
    "Geographical Outreach",
    "Use of Financial Services",
)

# Groups of adults that are compared, by the phrases that name them in the indicators.
COMPARISONS = {
    "gender": (", men", ", women"),
    "income": (", richest 60% by income", ", poorest 40% by income"),
    "age": (", ages 25+", ", ages 15-24"),
}

# Families whose imputed feature is logged again in the log-column table.
LOG_FAMILIES = ("Geographical Outreach", "Use of Financial Services")

# Indicators drawn on the world maps; the last one is the target.
MAP_INDICATORS = (
    "Account ownership (% of adults)",
    "Geographical Outreach, Number of Branches, Other Depository Corporations, Commercial banks, Number of",
    "gdp_per_capita",
)

# Continent left off the maps.
EXCLUDED_CONTINENT = "Antarctica"

# Seed of the train/test split and the share of test rows, in percent.
SPLIT_SEED = 10
TEST_PERCENT = 20

# Number of cross-validation folds.
FOLDS = 5

# L2 penalty of the ridge model (the stochastic-gradient model's default).
RIDGE_ALPHA = 0.0001

# Names of the three compared models.
MODEL_LINEAR = "Linear Regression"
MODEL_RIDGE = "Stochastic Gradient Descent Regression"
MODEL_POLY = "Polynomial Regression"
MODELS = (MODEL_LINEAR, MODEL_RIDGE, MODEL_POLY)

# Points on each kernel density curve.
DENSITY_POINTS = 200


def feature_column(family: str) -> str:
    """Column name of a family's feature: lower case, words joined by '_'."""
    out = []
    for ch in family.lower():
        out.append(ch if ch.isalnum() else "_")
    name = "".join(out)
    while "__" in name:
        name = name.replace("__", "_")
    return name.strip("_")


FEATURE_COLUMNS = tuple(feature_column(f) for f in FAMILIES)
LABEL_COLUMN = "log_gdp_per_capita"
