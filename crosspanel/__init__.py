"""crosspanel: indicator-panel analytics on Spark.

The library turns landed statistics-service records (survey indicator values,
SDMX series, code lists, country lists and map shapes) into a clean
cross-section of economies, derives model features from it, profiles them and
compares regression models, all as DataFrame and Spark SQL plans.

Sub-packages:

* ``sources``   - readers of the landed tables and stored stages.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame -> DataFrame steps (cleaning, statistics,
  features, models, chart tables, data quality).
* ``plans``     - composed jobs (cross-section, feature table, full run).
* ``streaming`` - Structured Streaming loads of the landed records.
"""

__version__ = "0.1.0"
