"""Near-duplicate documents by circulant MinHash.

Two permutations stand for a whole family: the first puts each shingle at a
position of a circle, the second orders the positions, and signature
coordinate k is the least order found when the circle is turned by k.  Bands
of coordinates propose candidates, four bits of each coordinate drop the
hopeless ones, and the rest are confirmed by exact Jaccard similarity of the
full shingle sets.

Only components are asked for, so each group of copies is joined through few
pairs.  Documents with equal sets become one class by aggregation.  Every class
is compared with the smallest one it shares a band with, then classes still
apart with one drawn from each of their bands, which joins up dense groups.  What is
apart after that is compared wherever the rarest shingles leave a link possible.
"""

from __future__ import annotations

import functools
import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosspanel.llm.components import connected_components
from crosspanel.llm.tables import join_groups, stored
from crosspanel.llm.text_blocks import LOWER, byte_set, mix, shingles, split_words, text_blocks, word_hashes

NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
COORDINATES = 252
CIRCLE = 1 << 20
#: Members of a group that are compared with its centre in one task.
GROUP_PART = 2000
#: Four bits of every coordinate, sixteen coordinates to a column.
BITS = [f"bits_{k}" for k in range(16)]
FOURTHS = 0x1111111111111111


def band_rows(similarity: float, coordinates: int = COORDINATES, miss: float = 1e-5) -> int:
    """The most rows a band can have if pairs at the threshold may be missed with probability ``miss``."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (coordinates // r) <= miss]
    return max(fits, default=1)


def circle_turns(coordinates: int = COORDINATES, seed: int = 1) -> np.ndarray:
    """Row p holds the orders met at position p as the circle turns."""
    order = np.random.RandomState(seed).permutation(CIRCLE).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: coordinates - 1]]), coordinates)


def signature(shingle_set: np.ndarray, turns: np.ndarray, seed: int = 1) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty shingle set."""
    position = (mix(shingle_set ^ np.uint64(seed)) & np.uint64(CIRCLE - 1)).astype(np.int64)
    low = np.full(turns.shape[1], CIRCLE, dtype=np.int32)
    for at in range(0, len(position), 2048):
        np.minimum(low, turns[position[at : at + 2048]].min(axis=0), out=low)
    return low


def _sets(column: pa.Array, width: int):
    for block in text_blocks(column):
        data = LOWER[block.data]
        starts, ends, first = split_words(block, NOT_SPACE)
        yield from shingles(word_hashes(data, starts, ends), first, width)


def _sign(width: int, rows: int, seed: int):
    """Task function: set size, two set digests, band keys and signature bits of each text."""
    bands = COORDINATES // rows

    def run(batches):
        turns = circle_turns(COORDINATES, seed)
        for batch in batches:
            size, one, two, keys, bits = [], [], [], [], []
            for found in _sets(batch.column(1), width):
                size.append(len(found))
                one.append(mix(found).sum(dtype=np.uint64))
                two.append(mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
                if len(found) == 0:
                    keys.append(None)
                    bits.append(np.zeros(128, dtype=np.uint8))
                    continue
                low = signature(found, turns, seed)
                key = np.arange(bands, dtype=np.uint64)
                for part in low[: bands * rows].reshape(bands, rows).T.astype(np.uint64):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
                keys.append(key.view(np.int64))
                fours = np.append(low & 15, [0] * (256 - COORDINATES)).astype(np.uint8)
                bits.append(fours[::2] | fours[1::2] << 4)
            packed = np.array(bits, dtype=np.uint8).reshape(-1, 128).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(size, pa.int64()),
                    pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
                    pa.array(keys, pa.list_(pa.int64())),
                    *(pa.array(packed[:, k]) for k in range(len(BITS))),
                ],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands", *BITS],
            )

    return run


def _near(similarity: float, one: str, two: str):
    """Whether signature bits leave the similarity possible.

    At similarity s two coordinates differ in these bits with probability
    15 / 16 * (1 - s); the limit is five standard deviations above that.
    """
    p = 15 / 16 * (1 - similarity)
    limit = COORDINATES * p + 5 * math.sqrt(COORDINATES * p * (1 - p))

    def differing(column: str):
        x = F.col(one)[column].bitwiseXOR(F.col(two)[column])
        for by in (1, 2):
            x = x.bitwiseOR(F.shiftright(x, by))
        return F.bit_count(x.bitwiseAND(F.lit(FOURTHS)))

    return functools.reduce(operator.add, map(differing, BITS)) <= limit


def _confirm(width: int, percent: int):
    """Task function over rows sorted by centre and part, the centre itself
    first: the pairs whose full sets reach the similarity."""

    def run(batches):
        centre, own = None, None
        for batch in batches:
            docs, centres = [], []
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for (doc, key), found in zip(keys, _sets(batch.column(2), width)):
                if doc == key:
                    centre, own = key, found
                    continue
                if centre != key:
                    raise ValueError(f"no text for document {key}")
                short, long = (found, own) if len(found) < len(own) else (own, found)
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                both = int((long[at] == short).sum())
                if 100 * both >= percent * (len(found) + len(own) - both):
                    docs.append(doc)
                    centres.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(centres, pa.int64())], names=["doc", "centre"])

    return run


def _links(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (doc, centre) whose exact similarity reaches the threshold."""
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP_PART).cast("int").alias("parts"))
    # A centre with many candidates is sent to several tasks, each with its share of them.
    members = pairs.join(parts, "centre").select(
        F.col("doc").alias("doc_id"), "centre", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part")
    )
    centres = parts.select(
        F.col("centre").alias("doc_id"), "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    return (
        texts.join(members.unionByName(centres), "doc_id")
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("doc_id") != F.col("centre"))
        .select("doc_id", "centre", "text")
        .mapInArrow(_confirm(width, percent), "doc long, centre long")
    )


def _still_apart(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the bands that the links do not join into one component yet, each with its component."""
    label = connected_components(links.toDF("a", "b")).withColumnRenamed("id", "doc")
    members = shared.join(label, "doc", "left").select("band", "doc", "bits", F.coalesce("component", "doc").alias("label"))
    bands = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return stored(members.join(bands.select("band"), "band", "left_semi"), "apart")


def _pairs_with_some(apart: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs of each member with one other of its band.

    Every band draws its centre anew, so a member of many bands meets many
    centres, while the pairs are never more than the members.
    """
    drawn = F.min_by(F.struct("doc", "bits", "label"), F.xxhash64("band", "doc"))
    centres = apart.groupBy("band").agg(drawn.alias("c")).select("band", "c.*").toDF("band", "centre", "centre_bits", "other")
    pairs = apart.join(centres, "band").where((F.col("label") != F.col("other")) & _near(similarity, "bits", "centre_bits"))
    return stored(pairs.select("doc", "centre").distinct(), "candidates")


def _list_shingles(width: int):
    """Task function: the distinct shingles of each text, one a row, with their number."""

    def run(batches):
        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), _sets(batch.column(1), width)):
                columns = [np.full(len(found), doc), np.full(len(found), len(found)), found.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "size", "shingle"])

    return run


def _pairs_by_rare_shingles(texts: DataFrame, apart: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs of different components that can still reach the similarity.

    Shingles are put in one order, the rarest first.  What two texts share
    then lies at or after their first shared shingle, so that shingle has to
    leave enough others behind it in both.  Copies of one text with edits of
    their own begin with shingles that nothing else has, and few are paired.
    """
    docs = apart.select("doc", "label").distinct()
    listed = texts.join(docs.withColumnRenamed("doc", "doc_id"), "doc_id", "left_semi").select("doc_id", "text")
    listed = stored(listed.mapInArrow(_list_shingles(width), "doc long, size long, shingle long"), "shingles")
    often = listed.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    onward = Window.partitionBy("doc").orderBy(F.desc("times"), "shingle")
    first = listed.join(often, "shingle").withColumn("left", F.row_number().over(onward))
    first = first.where(100 * F.col("left") >= percent * F.col("size")).join(docs, "doc")
    first = stored(first.select("shingle", "doc", "size", "left", "label"), "rare")
    others = first.toDF("shingle", "centre", "centre_size", "centre_left", "other")
    enough = (100 + percent) * F.least("left", "centre_left") >= percent * (F.col("size") + F.col("centre_size"))
    pairs = first.join(others, "shingle").where((F.col("label") > F.col("other")) & enough)
    return stored(pairs.select("doc", "centre").distinct(), "candidates")


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 80, seed: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * shared >= percent * all`` of their
    distinct shingles of ``width`` words (separated by ASCII white space, A-Z
    lower-cased).  ``component_id`` is the smallest doc_id reachable by links;
    ``kept`` marks the document that bears it.  Null texts and texts without
    words have no shingles and stay alone; texts with fewer than ``width``
    words have their whole sequence as the one shingle.  Repeated rows give
    repeated result rows of the same component.  Only ``doc_id`` and ``text``
    are read, whatever other columns there are; a null doc_id is dropped.
    """
    similarity = percent / 100
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.where("doc_id is not null")
    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, "
    schema += ", ".join(f"{b} long" for b in BITS)
    signed = stored(docs.mapInArrow(_sign(width, band_rows(similarity), seed), schema), "signatures")

    same = ["n_shingles", "digest_a", "digest_b"]
    # Texts without words make a group too, which may be large, but have no first document to be linked with.
    first = F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id")))
    classes = stored(signed.groupBy(*same).agg(first.alias("first_id"), F.count("*").alias("copies")), "classes")
    heads = classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"))

    banded = signed.join(heads, "doc_id", "left_semi").select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band"))
    bands = banded.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    bits = signed.select(F.col("doc_id").alias("doc"), F.struct(*BITS).alias("bits"))
    shared = stored(banded.join(bands.select("band"), "band", "left_semi").join(bits, "doc"), "bands")
    # The one join that moves texts of all documents; it runs the same way at every size.
    wanted = shared.select(F.col("doc").alias("doc_id")).distinct()
    texts = stored(docs.join(wanted.hint("merge"), "doc_id", "left_semi"), "texts")

    centre = shared.groupBy("band").agg(F.min(F.struct("doc", "bits")).alias("first"))
    centre = centre.select("band", F.col("first.doc").alias("centre"), F.col("first.bits").alias("centre_bits"))
    near = shared.join(centre, "band").where((F.col("doc") > F.col("centre")) & _near(similarity, "bits", "centre_bits"))
    pairs = stored(near.groupBy("doc").agg(F.min("centre").alias("centre")), "candidates")
    links = stored(_links(texts, pairs, width, percent), "links")
    pairs = _pairs_with_some(_still_apart(shared, links), similarity)
    links = stored(links.unionByName(_links(texts, pairs, width, percent)), "links")
    pairs = _pairs_by_rare_shingles(texts, _still_apart(shared, links), width, percent)
    links = links.unionByName(_links(texts, pairs, width, percent))

    label = connected_components(links.toDF("a", "b")).withColumnRenamed("id", "first_id")
    classes = classes.join(label, "first_id", "left").select(*same, "copies", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return join_groups(signed.select("doc_id", *same), stored(classes, "components"), same, "copies").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
