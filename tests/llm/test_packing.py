"""Packed documents against direct encoding, and how full the sequences are."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from crosspanel.llm import packing
from crosspanel.llm.packing import WordIds, cut_documents, join_sequences, pack_pieces, place_pieces


@pytest.fixture(scope="module")
def tokenizer() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_bytes()


def direct(tokenizer: bytes, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_ids_by_word_equal_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    rnd = random.Random(1)
    signs = ["a", "B", "'s", "'", "é", "é", "́", "Σ", "ς", "1", "23", "-", "…", "字", "🙂", " ", "\t", "\n", " ", " ", "\x0b", "\x1c", "<|endoftext|>"]
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(30))) for _ in range(300)]
    words = WordIds(tokenizer)
    for some in (texts[:150], texts[150:]):
        ids, sizes = words.encode(pa.array(some))
        ends = np.append(0, np.cumsum(sizes))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [direct(tokenizer, t) for t in some]


def test_pieces_make_up_the_documents_and_fill_sequences(spark, tokenizer):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(["alpha", "beta", "x1"], k=rnd.choice([1, 5, 30, 200]))) for _ in range(60)]
    rows = [*enumerate(texts), (100, None), (101, ""), (None, "left"), (5, "again"), (5, "again"), (102, "long " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as lot", "3 as sequence_id")
    packed = pack_pieces(cut_documents(docs, tokenizer, capacity=64), capacity=64)
    got = packed.collect()
    want = sorted((doc is None, doc or 0, [*direct(tokenizer, text), 0]) for doc, text in rows)
    by_doc: dict = {}
    for r in sorted(got, key=lambda r: r.start):
        assert r.length == len(r.token_ids) <= 64 and r.start == 64 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).extend(r.token_ids)
    for doc in set(by_doc) - {5}:  # rows that share an id are documents of their own
        assert by_doc[doc] == next(ids for none, d, ids in want if (None if none else d) == doc)
    assert sum(r.doc_id == 5 and r.piece == 0 for r in got) == 3
    sequences = {r.sequence_id: r.token_ids for r in join_sequences(packed).collect()}
    for r in got:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.token_ids
    assert sum(map(len, sequences.values())) == sum(r.length for r in got)
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= 1 + -(-sum(r.length for r in got) // 64)


def test_no_documents(spark, tokenizer):
    assert pack_pieces(cut_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer)).collect() == []


def test_each_piece_goes_where_the_squares_become_smallest():
    """The same choice worked out from the full sum of squares."""
    rnd = np.random.RandomState(3)
    capacity = 40
    for _ in range(20):
        lengths = rnd.randint(1, capacity + 1, 80)
        sequence, offset = place_pieces(lengths, capacity)
        gaps: dict[int, int] = {}
        for at in np.argsort(-lengths, kind="stable"):
            size, number = int(lengths[at]), int(sequence[at])
            squares = lambda g: sum(v * v for v in np.bincount([x for x in g if x > 0], minlength=1).tolist())
            options = {gap: squares([*(v for k, v in gaps.items() if k != key), gap - size]) for key, gap in gaps.items() if gap >= size}
            if number in gaps:
                assert options[gaps[number]] == min(options.values())
                assert offset[at] == capacity - gaps[number]
                gaps[number] -= size
            else:
                assert not options and offset[at] == 0
                gaps[number] = capacity - size


def test_sequences_are_nearly_full():
    lengths = np.random.RandomState(4).randint(1, 1500, 5000)
    sequence, _ = place_pieces(lengths, 2048)
    assert sequence.max() + 1 <= 1.002 * lengths.sum() / 2048 + 1
