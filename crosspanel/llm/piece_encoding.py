"""Encoding with a SentencePiece merge vocabulary, with seeded merge dropout.

Pieces are merged from an agenda ordered by score.  With dropout, a keyed hash
of the document, the word's position in it, the place and the piece decides
whether a candidate is skipped.  Every occurrence of a word so draws its own
segmentation, while one seed always gives the same result and another seed a
different one.  Every segmentation decodes to the text it was made from.

A word whose merges are all kept comes out as without dropout.  So the merges of
each distinct word are worked out once, and only occurrences that lose one of
them are merged anew.
"""

from __future__ import annotations

import heapq
import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose pieces a task remembers before it starts afresh, and characters of text it encodes at once.
REMEMBERED = 100_000
PART_CHARS = 250_000
#: Rows whose texts are Python strings at the same time.
ROWS = 500
#: Longer words are merged one by one, from a heap.
SHORT = 32
NONE = np.iinfo(np.int64).max


class Pieces:
    """A merge vocabulary read from a SentencePiece model (BPE with byte fallback)."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        loaded = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.raw: list[bytes] = []
        self.bytes = [0] * 256
        for k in range(loaded.vocab_size()):
            piece = loaded.id_to_piece(k)
            self.scores.append(loaded.get_score(k))
            if loaded.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif loaded.is_control(k) or loaded.is_unknown(k):
                self.raw.append(b"")
            else:
                # Blanks stand for themselves here, so the mark that stands for them in the model is a character like others.
                piece = piece.replace("▁", " ")
                self.ids[piece] = k
                self.raw.append(piece.encode())
        crossing = re.compile(r"[^ ] |\n.|.\n", re.DOTALL)
        if not all(self.bytes) or any(crossing.search(piece) for piece in self.ids):
            raise ValueError("the vocabulary needs all bytes, and no piece may cross the start of a word or a line")
        # Order in which pieces are merged; pieces of equal score have equal rank.
        self.rank = np.unique(-np.array(self.scores), return_inverse=True)[1].astype(np.int64)
        self.char = np.full(0x110000, -1, dtype=np.int64)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.char[ord(piece)] = k
        pairs = {
            self.ids[piece[:at]] * len(self.raw) + self.ids[piece[at:]]: k
            for piece, k in self.ids.items()
            for at in range(1, len(piece))
            if piece[:at] in self.ids and piece[at:] in self.ids
        }
        self.bits = max(4, len(pairs).bit_length() + 2)
        self.slots, self.merged = np.full(1 << self.bits, -1), np.full(1 << self.bits, -1)
        left = np.array(list(pairs), dtype=np.int64)
        into = np.array(list(pairs.values()), dtype=np.int64)
        slot, self.tries = self._slot(left), 0
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]], self.merged[slot[free]] = left[free], into[free]
            left, into, slot = (x[self.slots[slot] != left] for x in (left, into, (slot + 1) % len(self.slots)))
            self.tries += 1

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces makes, or -1."""
        pair = left * len(self.raw) + right
        slot = self._slot(pair)
        out = np.where(self.slots[slot] == pair, self.merged[slot], -1)
        open_ = np.flatnonzero((out < 0) & (self.slots[slot] >= 0))
        for step in range(1, self.tries):
            if len(open_) == 0:
                break
            at = (slot[open_] + step) % len(self.slots)
            hit = self.slots[at] == pair[open_]
            out[open_[hit]] = self.merged[at[hit]]
            open_ = open_[~hit & (self.slots[at] >= 0)]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; the blank put before it is taken off."""
        return b"".join([self.raw[k] for k in ids]).decode()[1:]


#: A word with the blanks before it, a line break, or blanks alone: no piece crosses these.
WORD = re.compile(r"\n| *[^ \n]+| +")


def segment(pieces: Pieces, word: str, dropout: float = 0.0, key: int = 0) -> tuple[int, ...]:
    """The piece ids of one word."""
    ids, scores = pieces.ids, pieces.scores
    if dropout == 0 and word in ids and len(word) == 1:
        return (ids[word],)
    symbols = list(word)
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    limit = int(dropout * (1 << 32))
    agenda = []
    for left in range(n - 1):
        both = word[left : left + 2]
        if both in ids:
            agenda.append((-scores[ids[both]], left, both))
    heapq.heapify(agenda)
    while agenda:
        _, left, both = heapq.heappop(agenda)
        right = after[left]
        if right >= n or not symbols[left] or symbols[left] + symbols[right] != both:
            continue
        if limit:
            mixed = (key ^ (left * 0x9E3779B97F4A7C15) ^ (ids[both] * 0xD6E8FEB86659FD93)) & 0xFFFFFFFFFFFFFFFF
            mixed = ((mixed ^ (mixed >> 32)) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF
            if (mixed >> 32) < limit:
                continue
        symbols[left], symbols[right] = both, ""
        right = after[left] = after[right]
        if right < n:
            before[right] = left
            wider = both + symbols[right]
            if wider in ids:
                heapq.heappush(agenda, (-scores[ids[wider]], left, wider))
        first = before[left]
        if first >= 0:
            wider = symbols[first] + both
            if wider in ids:
                heapq.heappush(agenda, (-scores[ids[wider]], first, wider))
    out: list[int] = []
    for symbol in symbols:
        if symbol in ids:
            out.append(ids[symbol])
        elif symbol:
            out.extend(pieces.bytes[b] for b in symbol.encode())
    return tuple(out)


def _mixed(key: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit keys from any others."""
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(31))


def _candidate(place: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """What a merge adds to the key of its word."""
    return (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (piece.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _skipped(mixed: np.ndarray, limit: int) -> np.ndarray:
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) < np.uint64(limit)


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all members of stretches, one stretch after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def merge_words(pieces: Pieces, words: list[str], dropout: float, keys: np.ndarray):
    """Merge many short words side by side, each with its own key.

    Every round takes the best candidate of each word.  Gives the piece ids of
    all words in a row, their number per word, the merges made (as
    ``_candidate`` has them) in a row, and their number per word.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    symbol = pieces.char[chars]
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(symbol)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    limit = int(dropout * (1 << 32))

    def worth(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order and merged piece of the candidates that begin at the given symbols."""
        after = np.minimum(at + 1, len(symbol) - 1)
        left, right = symbol[at], symbol[after]
        possible = (after > at) & (word[after] == word[at]) & (left >= 0) & (right >= 0)
        both = np.where(possible, pieces.joined(left, right), -1)
        if limit:
            both[_skipped(keys[word[at]] ^ _candidate(place[at], both), limit)] = -1
        return np.where(both < 0, NONE, pieces.rank[both] * SHORT + place[at]), both

    order, both = worth(np.arange(len(symbol)))
    done, made = [], [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    while len(symbol):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(word))))
        over = best == NONE
        if over.any():
            done.append((word[over], place[over], symbol[over]))
            left = ~over
            symbol, word, place, order, both, best = (x[left] for x in (symbol, word, place, order, both, best))
        merge = np.flatnonzero(order == best)
        made.append((word[merge], _candidate(place[merge], both[merge])))
        symbol[merge] = both[merge]
        stays = np.ones(len(symbol), dtype=bool)
        stays[merge + 1] = False
        merge -= np.arange(len(merge))
        symbol, word, place, order, both = (x[stays] for x in (symbol, word, place, order, both))
        changed = np.concatenate([merge, merge[merge > 0] - 1])
        order[changed], both[changed] = worth(changed)
    word, place, symbol = (np.concatenate(x) for x in zip(*done))
    by_word = np.argsort(word, kind="stable")
    word, place, symbol = word[by_word], place[by_word], symbol[by_word]
    # Characters without a piece are written as their bytes.
    bare = np.flatnonzero(symbol < 0)
    if len(bare):
        spelt = [[pieces.bytes[b] for b in words[k][at].encode()] for k, at in zip(word[bare].tolist(), place[bare].tolist())]
        sizes = np.ones(len(symbol), dtype=np.int64)
        sizes[bare] = [len(s) for s in spelt]
        symbol, word, wide = np.repeat(symbol, sizes), np.repeat(word, sizes), np.repeat(symbol < 0, sizes)
        symbol[wide] = list(itertools.chain.from_iterable(spelt))
    merged, merges = (np.concatenate(x) for x in zip(*made))
    count = lambda of: np.bincount(of, minlength=len(words))
    return symbol, count(word), merges[np.argsort(merged, kind="stable")], count(merged)


def segment_many(pieces: Pieces, words: list[str], dropout: float = 0.0, key: int = 0) -> list[tuple[int, ...]]:
    """What ``segment`` gives for each word, for many short words side by side."""
    flat, sizes, _, _ = merge_words(pieces, words, dropout, np.full(len(words), key, dtype=np.uint64))
    ends = np.cumsum(sizes).tolist()
    flat = flat.tolist()
    return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]


class Remembered(dict):
    """Numbers of the short words met so far, with the pieces and merges each has without dropout."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.latest: list[str] = []
        self.ids, self.merges = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        self.n_ids, self.n_merges = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        if len(word) > SHORT:
            return -1
        number = self[word] = len(self)
        self.latest.append(word)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, or -1 for a long one; new words are worked out all at once."""
        found = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        if self.latest:
            new = merge_words(self.pieces, self.latest, 0.0, np.zeros(0, np.uint64))
            have = self.ids, self.n_ids, self.merges, self.n_merges
            self.ids, self.n_ids, self.merges, self.n_merges = (np.concatenate(x) for x in zip(have, new))
            self.latest = []
        return found


class Encoder:
    def __init__(self, model: bytes, dropout: float, seed: int):
        self.pieces, self.dropout = Pieces(model), dropout
        self.seed = np.uint64((seed * 0xA0761D6478BD642F) & 0xFFFFFFFFFFFFFFFF)
        self.known = Remembered(self.pieces)

    def encode_flat(self, texts: list[str], documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in a row, and where each text begins and the last one ends.

        ``documents`` holds a 64-bit key of each text's document.
        """
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        n_words = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        words = list(itertools.chain.from_iterable(split))
        if not words:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        if len(self.known) > REMEMBERED:
            self.known = Remembered(self.pieces)
        known, number = self.known, self.known.numbers(words)
        short = np.flatnonzero(number >= 0)
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[short] = known.n_ids[number[short]]
        starts[short] = (np.cumsum(known.n_ids) - known.n_ids)[number[short]]
        position = _stretches(np.zeros(len(split), np.int64), n_words).astype(np.uint64)
        keys = _mixed(np.repeat(_mixed(documents ^ self.seed), n_words) + position * np.uint64(0x9E3779B97F4A7C15))
        flat = [known.ids]
        at = len(known.ids)
        limit = int(self.dropout * (1 << 32))
        if limit:
            n_merges = known.n_merges[number[short]]
            merges = known.merges[_stretches((np.cumsum(known.n_merges) - known.n_merges)[number[short]], n_merges)]
            lost = _skipped(np.repeat(keys[short], n_merges) ^ merges, limit)
            anew = np.unique(np.repeat(short, n_merges)[lost])
            if len(anew):
                ids, n_ids, _, _ = merge_words(self.pieces, [words[k] for k in anew.tolist()], self.dropout, keys[anew])
                sizes[anew], starts[anew] = n_ids, at + np.cumsum(n_ids) - n_ids
                flat.append(ids)
                at += len(ids)
        for k in np.flatnonzero(number < 0).tolist():
            ids = np.array(segment(self.pieces, words[k], self.dropout, int(keys[k])), dtype=np.int64)
            sizes[k], starts[k] = len(ids), at
            flat.append(ids)
            at += len(ids)
        ends = np.append(0, np.cumsum(sizes))
        return np.concatenate(flat)[_stretches(starts, sizes)], ends[np.append(0, np.cumsum(n_words))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The piece ids of each text, as in a document of its own number."""
        flat, ends = self.encode_flat(texts, np.arange(len(texts), dtype=np.uint64))
        return [flat[a:b].tolist() for a, b in itertools.pairwise(ends.tolist())]


def _parts(texts: list):
    """Stretches of a list of texts with a bounded number of characters each."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= PART_CHARS or at == len(texts) - 1:
            yield start, at + 1
            start, size = at + 1, 0


def _encode(model: bytes, dropout: float, seed: int):
    def run(batches):
        encoder = Encoder(model, dropout, seed)
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            texts = batch.column(1).to_pylist()
            documents = batch.column(2).to_numpy().view(np.uint64)
            for low, high in _parts(texts):
                part = texts[low:high]
                flat, ends = encoder.encode_flat([text or "" for text in part], documents[low:high])
                missing = np.array([text is None for text in part])
                stretches = itertools.pairwise(ends.tolist())
                same = [encoder.pieces.decode(flat[a:b].tolist()) == (text or "") for (a, b), text in zip(stretches, part)]
                ids, offsets = pa.array(flat.astype(np.int32)), pa.array(ends.astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, ids, mask=pa.array(missing))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), lists, pa.array(same, mask=missing)],
                    names=["doc_id", "token_ids", "lossless"],
                )

    return run


def _decode(model: bytes):
    def run(batches):
        pieces = Pieces(model)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return run


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def encode_pieces(documents: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``lossless`` (whether they decode to the text).

    ``model`` is the content of a SentencePiece model file.  Without dropout
    the ids are those of the SentencePiece library.  With it, every occurrence
    of a word draws its own segmentation, set by ``seed``, doc_id, text and the
    word's position.  A null text gives nulls, an empty one no ids.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    return docs.mapInArrow(_encode(model, dropout, seed), f"doc_id {_id_type(docs)}, token_ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; null ids give a null text."""
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(_decode(model), f"doc_id {_id_type(rows)}, text string")
