"""Benchmark passages in training documents, found with an FM-index per shard.

A shard is a block of texts.  Its index holds the runs of words that benchmark
items have at all; no phrase can touch any other word.  Every phrase is looked
up by backward search, its occurrences are located from sampled positions, and
overlapping ones are merged into spans to remove.

The phrases are prepared once, in blocks of bounded size that lie as files in
the shared folder.  A task reads one of them at a time.
"""

from __future__ import annotations

import io
import json
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.llm.fm_index import FMIndex
from crosspanel.llm.spans import replace_spans
from crosspanel.llm.tables import new_folder, stored
from crosspanel.llm.text_blocks import LOWER, Block, byte_set, char_positions, split_words, text_blocks, word_hashes

#: Letters and digits of ASCII and every other code point; after lower-casing, no A-Z is left.
WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Benchmark text whose phrases make one block.
PHRASE_BYTES = 8 << 20

SPANS = "array<struct<start:int,end:int>>"


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of the block in lower case, and each text's first word."""
    data = LOWER[block.data]
    starts, ends, first = split_words(Block(data, block.bounds, block.first), WORD_BYTES)
    return word_hashes(data, starts, ends), starts, ends, first


def _windows(symbols: np.ndarray, start: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """One row per phrase, filled with 0 on its left if it is shorter than the window."""
    rows = np.zeros((len(start), window), dtype=np.int32)
    for back in range(1, window + 1):
        reaches = length >= back
        rows[reaches, -back] = symbols[(start + length - back)[reaches]]
    return rows


def phrase_block(items: list[str], texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """The distinct phrases of some items as plain arrays, and which item has which."""
    found = [_words(block) for block in text_blocks(texts)]
    vocabulary, symbols = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    symbols = (symbols + 1).astype(np.int32)
    count = np.concatenate([np.diff(f[3]) for f in found])
    phrases = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), phrases)
    start = np.arange(len(item)) + np.repeat(np.cumsum(count) - count - np.cumsum(phrases) + phrases, phrases)
    length = np.minimum(count, window)[item]
    _, one, same = np.unique(_windows(symbols, start, length, window), axis=0, return_index=True, return_inverse=True)
    owned = np.unique(np.stack([same.reshape(-1), item], axis=1), axis=0)
    return {
        "vocabulary": vocabulary,
        "symbols": symbols,
        "start": start[one],
        "length": length[one],
        "owner_from": np.searchsorted(owned[:, 0], np.arange(len(one) + 1)),
        "owners": owned[:, 1],
        "items": np.frombuffer(json.dumps(items).encode(), dtype=np.uint8),
    }


def _write_phrases(folder: str, window: int):
    """Group function: write the phrases of a group of items to a file and give its path."""

    def run(items: pa.Table) -> pa.Table:
        out, path = io.BytesIO(), f"{folder}/{uuid.uuid4().hex}.npz"
        np.savez(out, **phrase_block(items["item"].to_pylist(), items["text"].combine_chunks(), window))
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(FileSystem.from_uri(path)[1]) as file:
            file.write(out.getvalue())
        return pa.table({"path": [path]})

    return run


class Phrases:
    """A block of phrases, ready to be looked for."""

    def __init__(self, block: dict[str, np.ndarray], window: int):
        self.vocabulary, self.lengths = block["vocabulary"], block["length"]
        self.symbols = _windows(block["symbols"], block["start"], self.lengths, window)
        self.bits = max(1, len(self.vocabulary).bit_length())
        self.owner_from, self.owners = block["owner_from"], block["owners"]
        self.items = json.loads(block["items"].tobytes())

    def items_of(self, phrase: int) -> list[str]:
        return [self.items[k] for k in self.owners[self.owner_from[phrase] : self.owner_from[phrase + 1]]]

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and word position of every occurrence in the texts."""
        none = np.zeros(0, dtype=np.int64)
        if len(self.lengths) == 0 or len(hashes) == 0:
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        known = symbols > 0
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        opens[first[:-1][first[:-1] < len(hashes)]] = True
        opens &= known
        run = np.cumsum(opens) - 1
        long_enough = known & (np.bincount(run[known], minlength=1)[run] >= self.lengths.min())
        words = np.flatnonzero(long_enough)
        if len(words) == 0:
            return none, none
        # Each run is followed by a 0, so a word's place moves on by the runs before it.
        run_of = np.cumsum(opens[words]) - 1
        place = np.arange(len(words)) + run_of
        sequence = np.zeros(place[-1] + 2, dtype=np.int64)
        sequence[place] = symbols[words]
        index = FMIndex(sequence, self.bits)
        low, high = index.search(self.symbols, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        back = np.zeros(len(sequence), dtype=np.int64)
        back[place] = words
        return phrase, back[index.locate(rows)]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open stretches as sorted stretches that do not overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] >= reach[:-1]
    last = np.flatnonzero(np.append(opens[1:], True)) if len(starts) else np.zeros(0, dtype=np.int64)
    return starts[opens], reach[last]


def _search(paths: list[str], window: int):
    """Task function: per text its word count, hit words as stretches of word numbers, removal spans and items."""
    held: dict[str, Phrases] = {}

    def phrases_in(path: str) -> Phrases:
        if path not in held:
            held.clear()
            files, inner = FileSystem.from_uri(path)
            with files.open_input_file(inner) as file, np.load(io.BytesIO(file.read())) as block:
                held[path] = Phrases(block, window)
        return held[path]

    def run(batches):
        for batch in batches:
            n_words, hits, spans, items = [], [], [], []
            for block in text_blocks(batch.column(1)):
                hashes, starts, ends, first = _words(block)
                n_words.extend(np.diff(first).tolist())
                owners: list[set[str]] = [set() for _ in range(block.rows)]
                low, high = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
                for path in paths:
                    phrases = phrases_in(path)
                    phrase, word = phrases.occurrences(hashes, first)
                    low.append(word)
                    high.append(word + phrases.lengths[phrase])
                    doc_of = np.searchsorted(first, word, side="right") - 1
                    for doc, p in np.unique(np.stack([doc_of, phrase], axis=1), axis=0).tolist():
                        owners[doc].update(phrases.items_of(p))
                low, high = _merged(np.concatenate(low), np.concatenate(high))
                chars = char_positions(block.data) if len(low) else None
                hit: list[list[dict]] = [[] for _ in range(block.rows)]
                span: list[list[dict]] = [[] for _ in range(block.rows)]
                doc_of = np.searchsorted(first, low, side="right") - 1
                for doc, a, b in zip(doc_of.tolist(), low.tolist(), high.tolist()):
                    base = chars[block.bounds[doc]]
                    hit[doc].append({"start": a - int(first[doc]), "end": b - int(first[doc])})
                    span[doc].append({"start": int(chars[starts[a]] - base), "end": int(chars[ends[b - 1]] - base)})
                hits += hit
                spans += span
                items += map(sorted, owners)
            stretch = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(n_words, pa.int64()),
                    pa.array(hits, stretch),
                    pa.array(spans, stretch),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=[*batch.schema.names, "n_words", "hits", "spans", "items"],
            )

    return run


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents' ``doc_id`` and ``text`` with what they share with the benchmark.

    Added are ``n_words``, ``hits`` (stretches of word numbers inside any
    occurrence), ``spans`` (the same as code point offsets, ready to be
    removed) and ``items`` (ids, as sorted strings, of the items with an
    occurrence).  A phrase is ``window`` consecutive words of an item, or all
    words of a shorter one.  Null and empty texts have no words; items with a
    null id or text are left out.  No benchmark text passes through the driver,
    and a task holds the phrases of about ``PHRASE_BYTES`` of it at once.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("item", "text"), F.lit(1 + int(size) // PHRASE_BYTES))
    write = _write_phrases(new_folder(documents.sparkSession, "phrases"), window)
    written = stored(items.groupBy(block.alias("block")).applyInArrow(write, "path string"), "phrase-list")
    paths = sorted(row.path for row in written.collect())
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{given}, n_words long, hits {SPANS}, spans {SPANS}, items array<string>"
    return docs.mapInArrow(_search(paths, window), schema)


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id`` and ``text`` of every document, the shared passages cut out."""
    found = find_benchmark_passages(documents, benchmark, window)
    return found.select("doc_id", replace_spans(F.col("text"), F.col("spans")).alias("text"))
