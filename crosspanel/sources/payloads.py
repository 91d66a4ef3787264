"""Decoding of landed JSON responses of the two services.

Responses are landed as text, one response (page) per row, for example with
``spark.read.text(folder, wholetext=True)``.  They are parsed once into
``VARIANT`` and the records are pulled out with typed paths, so nothing is
decoded in Python:

* survey service lists are ``[header, [record, ...]]`` envelopes; every page
  is read, not only the first;
* SDMX structure responses hold ``Structure.CodeLists.CodeList`` and
  ``Structure.KeyFamilies.KeyFamily.Components.Dimension``;
* SDMX data responses hold ``CompactData.DataSet.Series``, where a single
  series or a single observation may come as an object instead of a list.

The decoded tables have the shapes of the landed flat tables, so every job
runs on either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = "payload"


def _parsed(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    return payloads.withColumn("_v", F.parse_json(F.col(column)))


def _field(v: Column, names: Sequence[str], type_: str = "string") -> Column:
    """First present spelling of a key (services vary camelCase and lower case)."""
    return F.coalesce(*[F.try_variant_get(v, f'$["{n}"]', type_) for n in names])


def _list(v: Column, path: str) -> Column:
    """The list at ``path``; a single object there becomes a one-item list."""
    as_list = F.try_variant_get(v, path, "array<variant>")
    one = F.try_variant_get(v, path, "variant")
    return F.when(as_list.isNotNull(), as_list).when(one.isNotNull(), F.array(one))


def envelope_records(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """One ``rec`` variant per record of ``[header, [record, ...]]`` pages; empty pages give none."""
    p = _parsed(payloads, column)
    return p.select(F.explode(F.try_variant_get("_v", "$[1]", "array<variant>")).alias("rec"))


def dataset_catalog(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """``(id, name)`` of the dataset catalogue pages."""
    r = F.col("rec")
    return envelope_records(payloads, column).select(_field(r, ["id"]).alias("id"), _field(r, ["name"]).alias("name"))


def indicator_catalog(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """``(id, name, source_id, source_value)`` of indicator-list pages."""
    r = F.col("rec")
    return envelope_records(payloads, column).select(
        _field(r, ["id"]).alias("id"),
        _field(r, ["name"]).alias("name"),
        F.try_variant_get(r, "$.source.id", "string").alias("source_id"),
        F.try_variant_get(r, "$.source.value", "string").alias("source_value"),
    )


def countries(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """Country-list pages with lower-cased column names, income level and region unpacked."""
    r = F.col("rec")
    rec = envelope_records(payloads, column)

    def nested(keys: Sequence[str], field: str) -> Column:
        obj = F.coalesce(*[F.try_variant_get(r, f'$["{k}"]', "variant") for k in keys])
        return _field(obj, [field, field.lower()])

    return rec.select(
        _field(r, ["id"]).alias("id"),
        _field(r, ["iso2Code", "iso2code"]).alias("iso2code"),
        _field(r, ["name"]).alias("name"),
        nested(["region"], "value").alias("region_value"),
        nested(["incomeLevel", "incomelevel"], "id").alias("incomelevel_id"),
        nested(["incomeLevel", "incomelevel"], "value").alias("incomelevel_value"),
        _field(r, ["capitalCity", "capitalcity"]).alias("capitalcity"),
        _field(r, ["longitude"]).alias("longitude"),
        _field(r, ["latitude"]).alias("latitude"),
    )


def indicator_values(payloads: DataFrame, column: str = PAYLOAD, retrieved_at: str | None = None) -> DataFrame:
    """Value-record pages in the shape of the landed value table.

    ``retrieved_at`` names a column of ``payloads`` with the landing time.
    """
    p = _parsed(payloads, column)
    keep = [F.col(retrieved_at).alias("retrieved_at")] if retrieved_at else []
    rec = p.select(*keep, F.explode(F.try_variant_get("_v", "$[1]", "array<variant>")).alias("rec"))
    r = F.col("rec")
    return rec.select(
        F.try_variant_get(r, "$.indicator.id", "string").alias("indicator_id"),
        F.try_variant_get(r, "$.indicator.value", "string").alias("indicator_value"),
        F.try_variant_get(r, "$.country.id", "string").alias("country_id"),
        F.try_variant_get(r, "$.country.value", "string").alias("country_value"),
        _field(r, ["countryiso3code"]).alias("countryiso3code"),
        _field(r, ["date"]).alias("date"),
        _field(r, ["value"], "double").alias("value"),
        *(["retrieved_at"] if retrieved_at else []),
    )


def sdmx_codelists(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """``(codelist, code, description_lang, description_text)`` of structure responses."""
    p = _parsed(payloads, column)
    lists = p.select(F.explode(_list(F.col("_v"), "$.Structure.CodeLists.CodeList")).alias("cl"))
    codes = lists.select(
        _field(F.col("cl"), ["@id"]).alias("codelist"),
        F.explode(_list(F.col("cl"), "$.Code")).alias("c"),
    )
    c = F.col("c")
    return codes.select(
        "codelist",
        _field(c, ["@value"]).alias("code"),
        F.try_variant_get(c, '$.Description["@xml:lang"]', "string").alias("description_lang"),
        F.try_variant_get(c, '$.Description["#text"]', "string").alias("description_text"),
    )


def sdmx_dimensions(payloads: DataFrame, column: str = PAYLOAD) -> DataFrame:
    """``(position, dimension, codelist)`` of the data structure definitions."""
    p = _parsed(payloads, column)
    dims = p.select(
        F.posexplode(_list(F.col("_v"), "$.Structure.KeyFamilies.KeyFamily.Components.Dimension")).alias("pos", "d")
    )
    d = F.col("d")
    return dims.select(
        (F.col("pos") + 1).alias("position"),
        _field(d, ["@conceptRef"]).alias("dimension"),
        _field(d, ["@codelist"]).alias("codelist"),
    )


def sdmx_series(
    payloads: DataFrame,
    column: str = PAYLOAD,
    request_id: str | None = None,
    retrieved_at: str | None = None,
    single_observation: str = "keep",
) -> DataFrame:
    """Series of data responses in the shape of the landed series table.

    ``single_observation='keep'`` reads an ``Obs`` object as a one-item list;
    ``'drop'`` drops it, as a loop that only accepts lists would.
    """
    p = _parsed(payloads, column)
    keep = [F.col(c) for c in (request_id, retrieved_at) if c]
    series = p.select(*keep, F.explode(_list(F.col("_v"), "$.CompactData.DataSet.Series")).alias("s"))
    s = F.col("s")
    obs = _list(s, "$.Obs") if single_observation == "keep" else F.try_variant_get(s, "$.Obs", "array<variant>")

    def each(key: str) -> Column:
        return F.transform(obs, lambda o: F.try_variant_get(o, f'$["{key}"]', "string"))

    out = series.select(
        *[F.col(c) for c in (request_id, retrieved_at) if c],
        _field(s, ["@FREQ"]).alias("freq"),
        _field(s, ["@REF_AREA"]).alias("ref_area"),
        _field(s, ["@INDICATOR"]).alias("indicator"),
        _field(s, ["@UNIT_MULT"]).alias("unit_mult"),
        _field(s, ["@TIME_FORMAT"]).alias("time_format"),
        each("@TIME_PERIOD").alias("obs_time_period"),
        each("@OBS_VALUE").alias("obs_value"),
        each("@OBS_STATUS").alias("obs_status"),
    )
    renames = {request_id: "request_id", retrieved_at: "retrieved_at"}
    for old, new in renames.items():
        if old and old != new:
            out = out.withColumnRenamed(old, new)
    return out
