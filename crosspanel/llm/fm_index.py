"""A full-text index of symbol sequences: suffix order, wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    The last key must be unique.  Only suffixes that are still tied are sorted
    again, so the work follows the repeats in the sequence.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(n, dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 1
    while True:
        alone = new.copy()
        alone[:-1] &= new[1:]
        tied = np.flatnonzero(~alone)
        if len(tied) == 0:
            return order
        items = order[tied]
        key = rank[items] * n + rank[items + width]
        by_key = np.argsort(key, kind="stable")
        items, key = items[by_key], key[by_key]
        order[tied] = items
        differs = np.ones(len(tied), dtype=bool)
        differs[1:] = key[1:] != key[:-1]
        new[tied] = differs
        rank[items] = tied[np.maximum.accumulate(np.where(differs, np.arange(len(tied)), 0))]
        width *= 2


class WaveletRanks:
    """Counts of any symbol in any prefix of a sequence, one bit of the symbol per level."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            on = (values >> bit) & 1
            ones = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(on, out=ones[1:])
            self.levels.append((bit, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[on == 0], values[on == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        low = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            on = ((symbol >> bit) & 1).astype(bool)
            low, end = (np.where(on, zeros + ones[x], x - ones[x]) for x in (low, end))
        return end - low

    def at(self, place: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbol = np.zeros_like(place)
        for _, ones, zeros in self.levels:
            on = ones[place + 1] - ones[place]
            symbol = symbol * 2 + on
            place = np.where(on == 1, zeros + ones[place], place - ones[place])
        return symbol


class FMIndex:
    """Finds phrases in sequences of symbols from 1 up; 0 closes each sequence.

    ``symbols`` ends with 0.  A position is kept for every ``sample``-th symbol
    and for the first of each sequence; others are reached by stepping back.
    """

    def __init__(self, symbols: np.ndarray, bits: int, sample: int = 8):
        n = len(symbols)
        ends = symbols == 0
        order = suffix_order(np.where(ends, np.cumsum(ends), symbols + int(ends.sum())))
        self.ranks = WaveletRanks(symbols[order - 1], bits)
        self.before = np.zeros((1 << bits) + 1, dtype=np.int64)
        np.cumsum(np.bincount(symbols, minlength=1 << bits), out=self.before[1:])
        opens = np.arange(n) % sample == 0
        opens[0] = True
        opens[1:] |= ends[:-1]
        self.sampled = opens[order]
        self.sample_row = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, by backward search.

        Row i of ``phrases`` ends with its ``lengths[i]`` symbols.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.before[-1], dtype=np.int64)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            if len(live) == 0:
                break
            symbol = phrases[live, -step]
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions of the given suffixes."""
        out = np.zeros(len(rows), dtype=np.int64)
        live, steps = np.arange(len(rows)), 0
        while len(live):
            known = self.sampled[rows]
            out[live[known]] = self.positions[self.sample_row[rows[known]]] + steps
            live, rows = live[~known], rows[~known]
            symbol = self.ranks.at(rows)
            rows = self.before[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return out
