"""Nearest vectors by cross-polytope hashing.

A pseudo-rotation (random signs, then a Hadamard transform, three times) turns
every unit vector, and its nearest signed axis is its bucket.  Several
rotations give several tables.  A query looks into the buckets of its nearest
axes in every table, and all vectors found there are ranked by their exact
inner product.

Vectors are hashed in bands of similar length, so that a few long ones do not
make all others look alike.  A query whose buckets hold too little is compared
with all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosspanel.llm.tables import stored

TABLES = 4
#: Share of the signed axes that a query looks at.
PROBED = 0.25
#: Buckets of a table are gathered into this many cells, and cells are cut into parts that fit a task.
CELLS = 16
VECTOR_PART, QUERY_PART = 8192, 4096
#: The cell in which queries are compared with all vectors.
WHOLE_CELL = -1


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation; the width is a power of two."""
    random = np.random.RandomState(seed)
    n, width = vectors.shape
    for _ in range(3):
        vectors = vectors * random.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = vectors.reshape(n, width // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        vectors /= np.sqrt(width)
    return vectors


def _widened(vectors: np.ndarray, longest: np.ndarray, query: bool) -> np.ndarray:
    """Unit vectors whose angles to a query follow the inner products.

    Shorter vectors get the missing length in a coordinate that queries lack.
    """
    n, dim = vectors.shape
    out = np.zeros((n, 1 << dim.bit_length()))
    out[:, :dim] = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if query else longest)
    if not query:
        out[:, dim] = np.sqrt(np.maximum(0, 1 - (out[:, :dim] ** 2).sum(axis=1)))
    return out


def _hash(longest: dict[tuple[int, int], float], tables: int, seed: int):
    """Task function: each vector's bucket per table, and for queries the buckets to look into.

    ``longest`` has the greatest length by number of components and band.
    """

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy().astype(np.float64)
            start = np.cumsum(sizes) - sizes
            query = np.array(batch.column(2).to_pylist(), dtype=bool)
            bands = batch.column(3).to_pylist()
            own, probes = [None] * len(sizes), [None] * len(sizes)
            for dim in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dim)
                vectors = values[start[rows][:, None] + np.arange(dim)]
                asked = np.flatnonzero(query[rows])
                scale = np.array([longest[dim, bands[row]] for row in rows])[:, None]
                keys = np.empty((len(rows), tables), dtype=np.int32)
                looks = []
                for table in range(tables):
                    turned = rotated(_widened(vectors, scale, False), seed + table)
                    axis = np.abs(turned).argmax(axis=1)
                    keys[:, table] = 2 * axis + (turned[np.arange(len(rows)), axis] < 0)
                    turned = rotated(_widened(vectors[asked], scale[asked], True), seed + table)
                    signed = np.stack([turned, -turned], axis=2).reshape(len(asked), 2 * turned.shape[1])
                    count = max(1, int(PROBED * signed.shape[1]))
                    looks.append(np.argsort(-signed, axis=1, kind="stable")[:, :count])
                for k, row in enumerate(rows):
                    own[row] = keys[k]
                for k, row in enumerate(rows[asked]):
                    probes[row] = [look[k].astype(np.int32) for look in looks]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own, pa.list_(pa.int32())), pa.array(probes, pa.list_(pa.list_(pa.int32())))],
                names=[*batch.schema.names, "buckets", "probes"],
            )

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _nearest(k: int):
    """Group function: each query's k best among the vectors whose buckets it looks into."""

    def run(key, table):
        asks = np.array(table.column("looks").is_valid())
        table = table.append_column("asks", pa.array(asks)).sort_by("vec_id")
        base = table.filter(pa.compute.invert(table.column("asks")))
        asked = table.filter(table.column("asks"))
        found = [[], [], []]
        if base.num_rows and asked.num_rows:
            vectors, ids = _matrix(base.column("embedding")), base.column("vec_id").to_numpy()
            bucket = base.column("bucket").to_numpy()
            queries, query_ids = _matrix(asked.column("embedding")), asked.column("vec_id").to_numpy()
            looks = _matrix(asked.column("looks")).astype(np.int64)
            for at in range(0, len(queries), 256):
                some = queries[at : at + 256]
                open_ = np.zeros((len(some), max(bucket.max(), looks.max()) + 1), dtype=bool)
                np.put_along_axis(open_, looks[at : at + 256], True, axis=1)
                near = some @ vectors.T
                near = np.round(near / max(np.abs(near).max(), 1e-300), 12)  # equal vectors must tie
                near[~open_[:, bucket] | (query_ids[at : at + 256, None] == ids)] = -np.inf
                least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(some), -2.0)
                row, col = np.nonzero((near >= least[:, None]) & (near > -np.inf))
                order = np.lexsort((col, -near[row, col], row))
                row, col = row[order], col[order]
                first = np.searchsorted(row, row)
                keep = np.arange(len(row)) - first < k
                row, col = row[keep], col[keep]
                found[0].append(query_ids[at + row])
                found[1].append(ids[col])
                found[2].append((some[row] * vectors[col]).sum(axis=1))
        columns = [np.concatenate(x) if x else np.zeros(0) for x in found]
        return pa.table(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            names=["query_id", "vec_id", "score"],
        )

    return run


def _best(pairs: DataFrame, k: int, repeats: int) -> DataFrame:
    """Each query's k best pairs, of which each turns up ``repeats`` times at most."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    few = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k * repeats)
    ranked = few.select("query_id", "vec_id", "score").distinct().withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(base: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k best pairs of each query in every band and cell, worked out in blocks that fit a task.

    ``base`` has vec_id, embedding, dim, band, cell and bucket, ``asked`` has
    vec_id, embedding, dim, cell and looks.
    """
    # At most tables * CELLS + 1 rows per vector length and band.
    parts = lambda df, size, name, *by: df.groupBy(*by).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    grid = parts(base, VECTOR_PART, "v_parts", "dim", "band", "cell").join(parts(asked, QUERY_PART, "q_parts", "dim", "cell"), ["dim", "cell"])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    base = base.join(F.broadcast(grid), ["dim", "band", "cell"]).withColumn("v", one("v_parts")).withColumn("q", every("q_parts"))
    asked = asked.join(F.broadcast(grid), ["dim", "cell"]).withColumn("q", one("q_parts")).withColumn("v", every("v_parts"))
    return (
        base.withColumn("looks", F.lit(None).cast("array<int>"))
        .unionByName(asked.withColumn("bucket", F.lit(None).cast("int")))
        .select("dim", "band", "cell", "v", "q", "vec_id", "embedding", "bucket", "looks")
        .groupBy("dim", "band", "cell", "v", "q")
        .applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, seed: int = 1) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k nearest found vectors.

    Reads ``vec_id`` and ``embedding``.  Rows that fulfil ``is_query`` are
    looked up among all other rows; a vector with the query's own vec_id is no
    candidate.  ``score`` is the inner product of the vectors as given, in
    double precision; equal scores go by the smaller vec_id.  Vectors that are
    null, empty, zero or hold a null or non-finite component take no part, and
    vectors of different lengths do not meet.  Only a query with fewer than k
    candidates has fewer rows, one for each.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    square = F.least(F.greatest(square, F.lit(1e-300)), F.lit(1e300))
    # Lengths within a band differ by a factor of 1.42 at most; unit vectors lie in the middle of one.
    rows = rows.withColumn("band", F.round(F.log2(square)).cast("int"))
    bands = rows.groupBy(F.size("embedding"), "band").agg(F.sqrt(F.max(square))).collect()
    longest = {(dim, band): length for dim, band, length in bands}
    kind = rows.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {kind}, query boolean, band int, buckets array<int>, probes array<array<int>>"
    hashed = stored(rows.mapInArrow(_hash(longest, tables, seed), schema), "buckets").withColumn("dim", F.size("embedding"))

    cell = lambda table, bucket: (table * CELLS + bucket % CELLS).alias("cell")
    base = hashed.select("vec_id", "embedding", "dim", "band", F.posexplode("buckets").alias("no", "bucket"))
    base = base.select("vec_id", "embedding", "dim", "band", cell(F.col("no"), F.col("bucket")), "bucket")
    asked = hashed.where("query").select("vec_id", "embedding", "dim", F.posexplode("probes").alias("no", "looks"))
    asked = asked.withColumn("group", F.explode(F.array_distinct(F.transform("looks", lambda b: b % CELLS))))
    asked = asked.select("vec_id", "embedding", "dim", cell(F.col("no"), F.col("group")), "looks")

    nearest = stored(_best(_search(base, asked, k), k, tables), "nearest")

    # Queries that found too little are compared with all vectors.
    whole = F.lit(WHOLE_CELL).alias("cell")
    every_base = hashed.select("vec_id", "embedding", "dim", "band", whole, F.lit(0).alias("bucket"))
    every_asked = hashed.where("query").select("vec_id", "embedding", "dim", whole, F.array(F.lit(0)).alias("looks"))
    candidates = hashed.groupBy("dim").agg((F.count("*") - 1).alias("candidates"))
    found = nearest.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("found"))
    short = every_asked.join(F.broadcast(candidates), "dim").join(found, "vec_id", "left")
    short = short.where(F.coalesce("found", F.lit(0)) < F.least(F.lit(k), "candidates")).drop("candidates", "found")
    more = _search(every_base, short, k)
    return _best(nearest.drop("rank").unionByName(more), k, 2)
