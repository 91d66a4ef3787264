"""NumPy views of Arrow text columns: words, word hashes and shingles.

A record batch is read in blocks of a few megabytes of UTF-8, so a task's
memory does not depend on the batch size; one text longer than a block makes a
block of its own.  All work on a block is vectorised over its bytes or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


class Block:
    """Some consecutive texts of a batch as one byte array.

    ``bounds`` has one more entry than there are texts; text i is
    ``data[bounds[i]:bounds[i + 1]]``.  ``first`` is the row of the first text.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self.rows = len(bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in order; null is an empty text."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + block_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield Block(raw[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start], start)
        start = end


def char_positions(data: np.ndarray) -> np.ndarray:
    """For each byte offset (and the end), how many code points start before it."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out


def split_words(block: Block, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of member bytes: their starts and ends, and each text's first word."""
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(block.rows + 1, dtype=np.int64)
    inside = members[block.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.bounds] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[0] = closes[-1] = True
    opens[1:] |= ~inside[:-1]
    closes[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & opens)
    ends = np.flatnonzero(inside & closes) + 1
    return starts, ends, np.searchsorted(starts, block.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, taken eight bytes at a time."""
    length = ends - starts
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    if len(starts) == 0:
        return out
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    live, at, left = None, starts, length
    while True:
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        if live is None:
            out = mix(out ^ part)
        else:
            out[live] = mix(out[live] ^ part)
        more = np.flatnonzero(left > 8)
        if len(more) == 0:
            return out
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    n = len(hashes)
    salts = mix(np.arange(1, width + 1, dtype=np.uint64))
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(min(width, n)):
        joined[: n - k] += mix(hashes[k:] ^ salts[k])
    joined = mix(joined)
    for low, high in zip(first[:-1], first[1:]):
        count = high - low
        if count >= width:
            yield np.unique(joined[low : high - width + 1])
        elif count:
            yield mix(np.array([mix(hashes[low:high] ^ salts[:count]).sum(dtype=np.uint64) + np.uint64(count)]))
        else:
            yield np.zeros(0, dtype=np.uint64)
