"""Finding names in a list despite misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reduced_name(name: Column | str) -> Column:
    """A name in lower case without the word 'the' and without anything but letters and digits."""
    plain = F.regexp_replace(F.lower(name), r"(?<![\p{L}\p{Nd}])the(?![\p{L}\p{Nd}])", "")
    return F.regexp_replace(plain, r"[^\p{L}\p{Nd}]", "")


def shortened(text: Column, deletions: int) -> Column:
    """Hashes of the text and of all texts it becomes by leaving out up to ``deletions`` characters.

    Two texts that differ by so many edits at most have one of these in common.
    """
    texts = grown = F.array(text)
    for _ in range(deletions):
        without = lambda t: F.transform(
            F.when(F.char_length(t) > 0, F.sequence(F.lit(1), F.char_length(t))).otherwise(F.array().cast("array<int>")),
            lambda at: F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.char_length(t))),
        )
        grown = F.array_distinct(F.flatten(F.transform(grown, without)))
        texts = F.array_union(texts, grown)
    return F.transform(texts, lambda t: F.xxhash64(t))


def closest_names(names: DataFrame, listed: DataFrame, max_distance: int = 2) -> DataFrame:
    """``name``, ``listed_name`` and ``distance`` of the closest listed names of each name.

    Both inputs have one column ``name``.  Names are compared in reduced form;
    the distance counts inserted, deleted and replaced characters.  Ties give
    several rows; a name without a listed one within ``max_distance``, or without
    letters and digits, gives one row with nulls.

    Candidates are those that share a shortened form, so no name meets the whole
    list.  The number of shortened forms grows with the square of a name's
    length for two edits.
    """
    form = reduced_name("name").alias("form")
    keys = F.when(F.col("form") != "", shortened(F.col("form"), max_distance))
    asked = names.distinct().select("name", form).select("name", F.explode_outer(keys).alias("key"))
    # A fixed number of partitions: few bytes of names are much work.
    spread = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = listed.repartition(spread, "name").distinct().select("name", form).select(F.col("name").alias("listed_name"), F.explode(keys).alias("key"))
    # The index is many times as large as the list, by whose size Spark would decide to broadcast it.
    pairs = asked.join(index.hint("merge"), "key", "left").select("name", "listed_name").distinct()
    near = pairs.withColumn("distance", F.levenshtein(reduced_name("name"), reduced_name("listed_name")))
    found = F.col("distance") <= max_distance
    near = near.select("name", F.when(found, F.col("listed_name")).alias("listed_name"), F.when(found, F.col("distance")).alias("distance"))
    closest = Window.partitionBy("name").orderBy(F.asc_nulls_last("distance"))
    return near.distinct().withColumn("_rank", F.rank().over(closest)).where("_rank = 1").drop("_rank")


def misspelt_economies(indicator_values: DataFrame, economies: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each economy name in the value records that the country list lacks, the closest names in that list."""
    listed = economies.select("name")
    unknown = indicator_values.select(F.col("country_value").alias("name")).distinct().join(listed, "name", "left_anti")
    return closest_names(unknown, listed, max_distance).toDF("country_value", "economy_name", "distance")
