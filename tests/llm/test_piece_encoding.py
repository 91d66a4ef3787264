"""Encoding equals the SentencePiece library without dropout and is lossless with it."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from crosspanel.llm.piece_encoding import Encoder, Pieces, decode_pieces, encode_pieces, segment, segment_many

TEXTS = [None, "", " ", "  two  blanks ", "line\nbreaks \n\n x", "the ▁ mark", "日本語のテキスト𝄞", "x" * 3000, "tab\tand\r\0"]


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def test_equals_library_without_dropout(model):
    library = SentencePieceProcessor(model_proto=model)
    encoder = Encoder(model, 0.0, 1)
    rnd = random.Random(4)
    texts = [t for t in TEXTS if t and "▁" not in t]
    texts += ["".join(rnd.choice("thea  inonr\n,.é日") for _ in range(200)) for _ in range(50)]
    assert encoder.encode(texts) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_many_words_equal_one_by_one(model, dropout):
    pieces = Pieces(model)
    rnd = random.Random(6)
    words = ["".join(rnd.choice(" theaionrsé\t𝄞") for _ in range(rnd.randrange(1, 30))) for _ in range(3000)]
    assert segment_many(pieces, words, dropout, 99) == [segment(pieces, w, dropout, 99) for w in words]


def test_dropout_varies_and_decodes(spark, model):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(50, "the thinking of another station " * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as token_ids")
    first, second, again = ({r.doc_id: r for r in encode_pieces(df, model, 0.2, s).collect()} for s in (1, 2, 1))
    assert first == again and first[50].token_ids != second[50].token_ids
    assert all(r.lossless for r in first.values() if r.doc_id) and first[0].token_ids is None and first[1].token_ids == []
    assert {r.doc_id: r.text for r in decode_pieces(encode_pieces(df, model, 0.2), model).collect()} == dict(rows)
    assert encode_pieces(df.limit(0), model).collect() == []


def test_every_occurrence_draws_its_own_dropout(spark, model):
    word, pieces = " thinking", Pieces(model)
    text = word[1:] + word * 1999
    df = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    first, second = (r.token_ids for r in encode_pieces(df, model, 0.1).orderBy("doc_id").collect())
    assert first != second
    ways, at = Counter(), 0
    while at < len(first):
        end = at + 1
        while b"".join(pieces.raw[k] for k in first[at:end]) != word.encode():
            end += 1
        ways[tuple(first[at:end])] += 1
        at = end
    drawn = Counter(segment(pieces, word, 0.1, random.Random(k).getrandbits(64)) for k in range(2000))
    assert len(ways) > 5 and all(abs(ways[w] - n) < 150 for w, n in drawn.items())
