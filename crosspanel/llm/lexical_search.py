"""Ranked lexical search of a stated set of items in all documents.

A document counts only through the item vocabulary: its vector of term counts,
restricted to words that some item has, and its length class.  Documents that
agree in both score alike for every item, so they form one class.  Classes are
found by hash and confirmed by comparing the vectors, scored once, and replaced
by their members at the end, smallest doc_id first.

The item vocabulary reaches the tasks as a Bloom filter of fixed size.  The few
words that it lets through by mistake belong to no item and score nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosspanel.llm.ranking import LOWEST, Best
from crosspanel.llm.tables import stored
from crosspanel.llm.text_blocks import LOWER, byte_set, split_words, text_blocks, word_hashes

#: ASCII letters and digits, and everything outside ASCII.
TERM = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: The filter takes 4 MB, and a word sets four of its bits.
FILTER_BITS, PROBES = 1 << 25, 4
#: Terms of classes and of items that meet in one task, and term matches it adds up at once.
CLASS_TERMS, ITEM_TERMS, MATCHES = 1 << 18, 1 << 16, 1 << 22
#: Spark keeps bitmaps in blocks of so many bits.
BITMAP = 32768


def _slots(terms: np.ndarray) -> np.ndarray:
    """The filter bits of each term, a row for each."""
    step = (terms >> np.uint64(32)) | np.uint64(1)
    at = terms[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (at & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _terms(column: pa.Array):
    """Per block of texts: the hash of each term, its text's number within the block, and the number of texts."""
    for block in text_blocks(column):
        data = LOWER[block.data]
        starts, ends, first = split_words(block, TERM)
        yield word_hashes(data, starts, ends), np.repeat(np.arange(block.rows), np.diff(first)), np.diff(first)


def _item_terms(batches):
    """Task function: the terms of each item, one a row, with their filter bits."""
    for batch in batches:
        row = 0
        for terms, text, sizes in _terms(batch.column(1)):
            slots = _slots(terms)
            ends = np.arange(0, slots.size + 1, PROBES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + text)),
                    pa.array(terms.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.ravel())),
                ],
                names=["item_id", "term", "slots"],
            )
            row += len(sizes)


def _vectors(bits: bytes):
    """Task function: the number of terms of each document, and how often it has each term that passes the filter."""

    def run(batches):
        known = np.frombuffer(bits, dtype=np.uint8)
        for batch in batches:
            row = 0
            for terms, text, sizes in _terms(batch.column(1)):
                passed = np.arange(len(terms))
                for slot in _slots(terms).T:
                    slot = slot[passed]
                    passed = passed[(known[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
                order = passed[np.lexsort((terms[passed], text[passed]))]
                term, of = terms[order], text[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (term[1:] != term[:-1]) | (of[1:] != of[:-1])
                first = np.flatnonzero(new)
                ends = pa.array(np.searchsorted(of[first], np.arange(len(sizes) + 1)).astype(np.int32))
                times = np.diff(np.append(first, len(order)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sizes)),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(ends, pa.array(term[first].view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    names=["doc_id", "n", "terms", "times"],
                )
                row += len(sizes)

    return run


def _filter(items: DataFrame) -> bytes:
    """The Bloom filter of all item terms."""
    slot = items.select(F.explode(F.transform("slots", lambda s: s + 1)).alias("slot"))
    blocks = slot.groupBy(F.bitmap_bucket_number("slot").alias("block"))
    out = bytearray(FILTER_BITS // 8)
    # At most FILTER_BITS / BITMAP rows of 4 KB.
    for block, bits in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).collect():
        out[(block - 1) * BITMAP // 8 : block * BITMAP // 8] = bits
    return bytes(out)


def _sums(cell: np.ndarray, value: np.ndarray, cells: int) -> np.ndarray:
    """Exact integer sums per cell; bincount adds in double precision, so values go in two halves."""
    high = np.bincount(cell, value >> 20, cells).astype(np.int64)
    return (high << 20) + np.bincount(cell, value & 0xFFFFF, cells).astype(np.int64)


def _score(k: int):
    """Group function: the k best classes of some for each of some items."""

    def run(classes: pa.Table, items: pa.Table) -> pa.Table:
        # Classes lie in the order of their ids, so ties stay in it.
        classes = classes.sort_by([("class_id", "ascending"), ("digest", "ascending")])
        lists = classes.column("terms").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        term = lists.flatten().to_numpy()
        times = classes.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        of = np.repeat(np.arange(len(sizes)), sizes)
        m = classes.column("m").to_numpy()[of]

        names = items.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        items = items.append_column("item", names.indices).sort_by("term")
        posted, weight, item = (items.column(c).to_numpy() for c in ("term", "weight", "item"))
        first, last = np.searchsorted(posted, term), np.searchsorted(posted, term, side="right")
        hit = np.flatnonzero(last > first)
        first, matches, of = first[hit], (last - first)[hit], of[hit]
        value = weight[first] * (1_000_000_000 * times[hit] // (1000 * times[hit] + 20 * m[hit]))

        n = len(names.dictionary)
        best = Best(n, k)
        ends = np.append(0, np.cumsum(np.bincount(of, matches, len(sizes)))).astype(np.int64)
        start = 0
        while start < len(sizes):
            # As many classes as fit, by their matches with items and by the size of the table of sums.
            end = int(np.searchsorted(ends, ends[start] + MATCHES, side="right")) - 1
            end = min(max(end, start + 1), start + max(1, MATCHES // max(n, 1)), len(sizes))
            a, b = np.searchsorted(of, [start, end])
            count = matches[a:b]
            at = np.arange(count.sum()) + np.repeat(first[a:b] - np.cumsum(count) + count, count)
            cell = item[at].astype(np.int64) * (end - start) + np.repeat(of[a:b] - start, count)
            total = _sums(cell, np.repeat(value[a:b], count), n * (end - start)).reshape(n, end - start)
            best.add(np.arange(n), np.arange(start, end), np.where(total > 0, total, LOWEST))
            start = end
        return pa.table(
            [
                names.dictionary.take(pa.array(best.ranking)),
                *(classes.column(c).take(pa.array(best.id)) for c in ("class_id", "digest")),
                pa.array(best.score),
            ],
            names=["item_id", "class_id", "digest", "score"],
        )

    return run


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the k best documents of each item.

    Terms are runs of ASCII letters, digits and characters outside ASCII, A-Z
    lower-cased; words are told apart by 64-bit hashes.  With N documents that
    have a term, L terms in them, n terms in a document and df documents with a
    term, a term weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and a
    document's length counts as ``m = 50 + 50nN div L``.  The score sums
    ``w * (10^9 tf div (1000 tf + 20m))`` over the item's distinct terms.  Only
    scores above 0 are listed; equal ones go by the smaller doc_id.

    Reads ``doc_id`` and ``text``, ``item_id`` and ``text``.  Null and empty
    texts have no terms.  Rows with the same item_id, null included, are one
    item.  Every document row counts and is ranked on its own, but rows without
    doc_id are not listed.  No documents or no items give no rows.
    """
    named = items.select("item_id", F.col("text").cast("string").alias("text"))
    item_type = named.schema["item_id"].dataType.simpleString()
    asked = named.mapInArrow(_item_terms, f"item_id {item_type}, term long, slots array<long>").distinct()
    asked = stored(asked, "item_terms")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n long, terms array<long>, times array<int>"
    vectors = stored(docs.mapInArrow(_vectors(_filter(asked)), schema), "term_counts")

    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total.docs or 1, total.terms or 1
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    asked = stored(asked.join(found, "term").select("item_id", "term", weight.alias("weight")), "item_weights")

    m = F.expr(f"50 + (50 * n * {n_docs}L) div {n_terms}L").alias("m")
    known = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", m, "terms", "times")
    known = known.withColumn("digest", F.xxhash64("m", "terms", "times"))
    # Only the first k members of a class can be among the k best of an item.
    alike = Window.partitionBy("digest", "m", "terms", "times").orderBy("doc_id")
    so_far = alike.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    member = known.withColumn("place", F.row_number().over(alike)).withColumn("class_id", F.min("doc_id").over(so_far))
    member = member.where(F.col("place") <= k)
    head = F.col("place") == 1
    member = member.select(
        "class_id", "digest", "doc_id", "place", "m", F.when(head, F.col("terms")).alias("terms"), F.when(head, F.col("times")).alias("times")
    )
    member = stored(member, "classes")

    heads = member.where("place = 1").select("class_id", "digest", "m", "terms", "times")
    parts = heads.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts, blocks = 1 + parts // CLASS_TERMS, 1 + asked.count() // ITEM_TERMS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    heads = heads.withColumn("part", F.pmod(F.xxhash64("class_id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    scored = heads.groupBy("part", "block").cogroup(asked.groupBy("part", "block"))
    scored = scored.applyInArrow(_score(k), f"item_id {item_type}, class_id long, digest long, score long")

    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "class_id", "digest")
    scored = scored.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place")
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "digest")
    listed = scored.join(member.select("class_id", "digest", "doc_id"), ["class_id", "digest"]).withColumn("rank", F.row_number().over(ranked))
    return listed.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
