"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.sources.store import shared_dir


def new_folder(spark, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/crosspanel/text/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back, so that later steps neither
    repeat the work before them nor depend on executors that may be lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A group counts as large from this share of all rows, so there are at most as many large groups.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Left join of rows with what is known of their groups, large groups included.

    ``groups`` has one row per group, with its number of rows in ``count``.
    Rows of large groups stay where they are and meet a broadcast table of at
    most ``LARGE_SHARE`` groups; only the others are shuffled by their keys.
    Rows with a null key belong to no group.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    large = F.col(count) * LARGE_SHARE > total
    value = [c for c in groups.columns if c not in keys and c != count]
    inside = groups.where(large).select(*keys, F.struct(*value).alias("_large"))
    met = rows.join(F.broadcast(inside), keys, "left")
    at_once = met.where("_large is not null").select(*rows.columns, *(F.col("_large")[c].alias(c) for c in value))
    others = met.where("_large is null").select(*rows.columns)
    return at_once.unionByName(others.join(groups.where(~large).select(*keys, *value), keys, "left").select(*at_once.columns))
