"""Packing documents into training sequences of a fixed length.

Documents are encoded, cut where they are longer than a sequence, and placed by
the sum-of-squares rule: among the open sequences with room for a piece, it goes
to the one that leaves the squared numbers of open sequences per remaining gap
smallest.  That keeps gaps of every size at hand, so late pieces find a gap that
they fill exactly.  The longest pieces go first, and a new sequence is opened
only when no open one has room.

Pieces are dealt at random into lots that a task packs on its own.  A lot has
thousands of pieces and ends with about one sequence more than its tokens need.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosspanel.llm.tables import stored

#: Pieces that one task packs.
LOT = 16384
#: Bytes of text encoded at once, and words whose ids a task remembers before it starts afresh.
PART_BYTES = 8 << 20
REMEMBERED = 500_000
#: New words handed to the tokenizer at once, and plain ones put into one text.
ENCODED, LINE = 20_000, 64
#: Latin letters, perhaps with punctuation after them: one or two parts to a tokenizer that splits at punctuation.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+([.,;:!?]*)")


class WordIds:
    """Token ids of texts, with the ids of each distinct word worked out once.

    The tokenizer must never join tokens across white space.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        signs, normalizer = "".join(map(chr, range(33, 127))), self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(signs) == signs.lower()
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.closes[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has."""
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [e.ids for e in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes

    def _encoded_plain(self, words: list[str], parts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of known numbers of parts, many to a text: each part ends with a token that closes it."""
        lines = [" ".join(words[at : at + LINE]) for at in range(0, len(words), LINE)]
        ids, _ = self._encoded(lines)
        closing = np.flatnonzero(self.closes[ids])
        if len(closing) != sum(parts):  # this tokenizer does not mark the ends of words
            return self._encoded(words)
        return ids, np.diff(closing[np.cumsum(parts, dtype=np.int64) - 1], prepend=-1)

    def _numbers(self, words: list[str]) -> np.ndarray:
        # Case makes no difference to the tokens of ASCII words, as the tokenizer lowers it first.
        words = [word.lower() if self.lowers and word.isascii() else word for word in words]
        known = self.number
        new = [word for word in dict.fromkeys(words) if word not in known]
        for at in range(0, len(new), ENCODED):
            plain, parts, other = [], [], []
            for word in new[at : at + ENCODED]:
                if match := PLAIN.fullmatch(word):
                    plain.append(word)
                    parts.append(2 if match[1] else 1)
                else:
                    other.append(word)
            for some, (ids, sizes) in ((plain, self._encoded_plain(plain, parts)), (other, self._encoded(other))):
                known.update(zip(some, range(len(known), len(known) + len(some))))
                self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has.  No text is null."""
        if len(self.sizes) > REMEMBERED:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        number = self._numbers(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        sizes = self.sizes[number]
        starts = (np.cumsum(self.sizes) - self.sizes)[number]
        ends = np.append(0, np.cumsum(sizes))
        flat = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return flat, np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])


def _slices(texts: pa.Array):
    """Stretches of a column of texts with a bounded number of bytes; a longer text stands alone."""
    bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PART_BYTES, side="right")) - 1)
        yield start, end
        start = end


def _cut(tokenizer: bytes, capacity: int, end_id: int):
    def run(batches):
        words = WordIds(tokenizer)
        for batch in batches:
            column = pc.fill_null(batch.column(1), "")
            for low, high in _slices(column):
                ids, sizes = words.encode(column.slice(low, high - low))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]
                length = np.minimum(capacity, sizes[doc] - piece * capacity)
                ends = np.append(0, np.cumsum(length)).tolist()
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(low + doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"],
                )

    return run


def cut_documents(documents: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every document in pieces of ``capacity`` tokens at most.

    ``tokenizer`` is the content of a tokenizers JSON file whose tokens never
    cross white space.  Reads ``doc_id`` and ``text``; every row is a document,
    also if doc_id is null or repeats.  ``end_id`` follows each text, so a null
    or empty text is a piece of one token.  Only the last piece of a document
    may be shorter than ``capacity``.  ``start`` counts the document's tokens
    before the piece, ``ids_crc32`` is taken over little-endian 32-bit ids.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
    return docs.mapInArrow(_cut(tokenizer, capacity, end_id), schema + "ids_crc32 long, token_ids array<int>")


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the sequence that takes each piece, and the piece's place in it."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity)]  # open sequences by gap
    count = np.zeros(capacity)  # how many there are; none has gap 0, as full ones are closed
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for at, size in zip(order.tolist(), lengths[order].tolist()):
        gap = capacity
        room = count[size:]
        if len(room):
            # Half the change in the sum of squares when a gap shrinks by this piece, less one.
            change = count[: capacity - size] - room
            change[0] -= 0.5
            change[room == 0] = np.inf
            left = int(change.argmin())
            if change[left] < np.inf:
                gap = left + size
        if gap == capacity:
            number, opened = opened, opened + 1
        else:
            number = waiting[gap].pop()
            count[gap] -= 1
        sequence[at], offset[at] = number, capacity - gap
        if gap > size:
            waiting[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def _pack(capacity: int):
    def run(key, lot):
        sequence, offset = place_pieces(lot.column("length").to_numpy(), capacity)
        lot = lot.drop_columns(["lot"])
        return lot.append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence)).append_column("offset", pa.array(offset))

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of ``capacity`` tokens at most.

    Reads ``length``, which lies between 1 and ``capacity``, and hands all other
    columns through.  The places in a sequence have no gaps.  No pieces give no
    sequences.
    """
    # Stored, as the random lots could differ when worked out again.
    dealt = stored(pieces.withColumn("lot", F.xxhash64(F.monotonically_increasing_id())), "pieces")
    lots = max(1, -(-dealt.count() // LOT))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = dealt.withColumn("lot", F.pmod("lot", F.lit(lots)))
    return dealt.groupBy("lot").applyInArrow(_pack(capacity), schema + ", sequence_id long, offset long")


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``token_ids`` of its pieces in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))
