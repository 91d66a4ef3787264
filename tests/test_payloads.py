"""Landed JSON responses decode back to the flat tables they were made from.

The responses here are made up for the test: Spark writes the odd tables out
as service-shaped JSON pages, and the decoders must recover every row.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from crosspanel.sources import payloads
from crosspanel.sources.tables import table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _pages(records, key, struct_col):
    header = F.struct(F.lit(1).alias("page"), F.lit(1).alias("pages"))
    grouped = records.groupBy(key).agg(F.collect_list(struct_col).alias("recs"))
    return grouped.select(
        F.concat(F.lit("["), F.to_json(header), F.lit(","), F.to_json("recs"), F.lit("]")).alias("payload")
    )


def test_country_pages(spark, odd):
    econ = spark.read.parquet(table_path(odd, "economies"))
    rec = F.struct(
        "id", F.col("iso2code").alias("iso2Code"), "name",
        F.struct(F.col("region_id").alias("id"), F.col("region_value").alias("value")).alias("region"),
        F.struct(F.col("incomelevel_id").alias("id"), F.col("incomelevel_value").alias("value")).alias("incomeLevel"),
        F.col("capitalcity").alias("capitalCity"), "longitude", "latitude",
    )
    pages = _pages(econ, F.pmod(F.xxhash64("id"), F.lit(4)), rec)
    got = payloads.countries(pages)
    cols = ["id", "iso2code", "name", "region_value", "incomelevel_id", "incomelevel_value", "capitalcity",
            "longitude", "latitude"]
    assert _rows(got.select(*cols)) == _rows(econ.select(*cols))


def test_catalogue_pages(spark, odd):
    ds = spark.read.parquet(table_path(odd, "data_sources"))
    assert _rows(payloads.dataset_catalog(_pages(ds, F.lit(1), F.struct("id", "name")))) == _rows(ds.select("id", "name"))
    cat = spark.read.parquet(table_path(odd, "indicator_catalog"))
    rec = F.struct("id", "name", F.struct(F.col("source_id").alias("id"), F.col("source_value").alias("value")).alias("source"))
    got = payloads.indicator_catalog(_pages(cat, "source_id", rec))
    assert _rows(got) == _rows(cat.select("id", "name", "source_id", "source_value"))


def test_value_pages(spark, odd):
    vals = spark.read.parquet(table_path(odd, "indicator_values")).filter(~F.isnan(F.coalesce("value", F.lit(0.0))))
    rec = F.struct(
        F.struct(F.col("indicator_id").alias("id"), F.col("indicator_value").alias("value")).alias("indicator"),
        F.struct(F.col("country_id").alias("id"), F.col("country_value").alias("value")).alias("country"),
        "countryiso3code", "date", "value",
    )
    landed = vals.groupBy("retrieved_at", "indicator_id").agg(F.collect_list(rec).alias("recs")).select(
        "retrieved_at", F.concat(F.lit('[{"page":1},'), F.to_json("recs"), F.lit("]")).alias("payload"))
    got = payloads.indicator_values(landed, retrieved_at="retrieved_at")
    cols = ["indicator_id", "indicator_value", "country_id", "country_value", "countryiso3code", "date", "value",
            "retrieved_at"]
    assert _rows(got.select(*cols)) == _rows(vals.select(*cols))


def test_sdmx_structure(spark, odd):
    codes = spark.read.parquet(table_path(odd, "sdmx_codes"))
    code = F.struct(
        F.col("code").alias("@value"),
        F.struct(F.col("description_lang").alias("@xml:lang"), F.col("description_text").alias("#text")).alias("Description"),
    )
    lists = codes.groupBy("codelist").agg(F.collect_list(code).alias("Code"))
    doc = lists.agg(F.collect_list(F.struct(F.col("codelist").alias("@id"), "Code")).alias("CodeList"))
    dims = F.array(*[F.struct(F.lit(d).alias("@conceptRef"), F.lit(c).alias("@codelist"))
                     for d, c in [("FREQ", "CL_FREQ"), ("REF_AREA", "CL_AREA_BKA"), ("INDICATOR", "CL_INDICATOR_BKA")]])
    payload = doc.select(F.to_json(F.struct(F.struct(
        F.struct("CodeList").alias("CodeLists"),
        F.struct(F.struct(F.struct(dims.alias("Dimension")).alias("Components")).alias("KeyFamily")).alias("KeyFamilies"),
    ).alias("Structure"))).alias("payload"))
    got = payloads.sdmx_codelists(payload)
    assert _rows(got) == _rows(codes.select("codelist", "code", "description_lang", "description_text"))
    assert [tuple(r) for r in payloads.sdmx_dimensions(payload).orderBy("position").collect()] == [
        (1, "FREQ", "CL_FREQ"), (2, "REF_AREA", "CL_AREA_BKA"), (3, "INDICATOR", "CL_INDICATOR_BKA")]


def test_sdmx_data_with_single_observations(spark, odd):
    series = spark.read.parquet(table_path(odd, "sdmx_series")).filter(
        F.col("obs_value").isNull() == F.col("obs_time_period").isNull())
    series = series.dropDuplicates()
    obs = F.arrays_zip(
        F.col("obs_time_period").alias("@TIME_PERIOD"), F.col("obs_value").alias("@OBS_VALUE"),
        F.coalesce("obs_status", F.array_repeat(F.lit(None).cast("string"), F.size("obs_value"))).alias("@OBS_STATUS"),
    )
    as_json = F.when(F.size("obs_value") == 1, F.to_json(obs[0])).otherwise(F.to_json(obs))
    head = F.to_json(F.struct(
        F.col("freq").alias("@FREQ"), F.col("ref_area").alias("@REF_AREA"), F.col("indicator").alias("@INDICATOR"),
        F.col("unit_mult").alias("@UNIT_MULT"), F.col("time_format").alias("@TIME_FORMAT")))
    one = F.when(F.col("obs_value").isNull(), head).otherwise(
        F.concat(F.expr("substr(" + "to_json(named_struct('@FREQ', freq, '@REF_AREA', ref_area, '@INDICATOR', indicator,"
                        " '@UNIT_MULT', unit_mult, '@TIME_FORMAT', time_format))" + ", 1, length(" +
                        "to_json(named_struct('@FREQ', freq, '@REF_AREA', ref_area, '@INDICATOR', indicator,"
                        " '@UNIT_MULT', unit_mult, '@TIME_FORMAT', time_format))) - 1)"),
                 F.lit(',"Obs":'), as_json, F.lit("}")))
    pages = series.groupBy("request_id", "retrieved_at").agg(F.concat_ws(",", F.collect_list(one)).alias("s")).select(
        "request_id", "retrieved_at",
        F.concat(F.lit('{"CompactData":{"DataSet":{"Series":['), F.col("s"), F.lit("]}}}")).alias("payload"))
    got = payloads.sdmx_series(pages, request_id="request_id", retrieved_at="retrieved_at")
    cols = ["request_id", "retrieved_at", "freq", "ref_area", "indicator", "obs_time_period", "obs_value"]
    assert _rows(got.select(*cols)) == _rows(series.select(*cols))
    dropped = payloads.sdmx_series(pages, request_id="request_id", retrieved_at="retrieved_at",
                                   single_observation="drop")
    singles = series.filter(F.size("obs_value") == 1).count()
    assert dropped.filter(F.col("obs_value").isNull()).count() == got.filter(F.col("obs_value").isNull()).count() + singles
