"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the edges ``a``, ``b``.

    In each round every vertex takes the name of the first among itself and its
    neighbours, edges are renamed and those inside one name vanish.  First means
    the smallest id in every other round, which settles groups around a centre
    at once, and the smallest hash in the others, which halves long chains.
    Neighbours are reduced by a combined minimum, so a vertex with many edges is
    no burden.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    names, rounds = None, 0
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(c, F.lit(rounds)) if rounds % 2 else F.col(c)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        name = F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a"))
        step = stored(first.select(F.col("a").alias("id"), name.alias("name")), "names")
        if names is None:
            names = step
        else:
            onward = step.toDF("component_old", "onward")
            names = names.toDF("id", "component_old").join(onward, "component_old", "left")
            names = stored(names.select("id", F.coalesce("onward", "component_old").alias("name")), "names")
        low, high = step.toDF("a", "name_a"), step.toDF("b", "name_b")
        edges = edges.join(low, "a").join(high, "b").where("name_a <> name_b")
        edges = edges.select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b"))
        edges = stored(edges.distinct(), "edges")
        rounds += 1
    if names is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = names.groupBy("name").agg(F.min("id").alias("component"))
    return names.join(smallest, "name").select("id", "component")
