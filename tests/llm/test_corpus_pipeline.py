"""The whole pipeline on a few made-up documents; the credential is invented."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from crosspanel.llm.jobs import piece_model
from crosspanel.llm.piece_encoding import decode_pieces
from crosspanel.sources.tables import table_path


def test_every_stage_takes_effect(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plain = " ".join(f"word{k} and" for k in range(40))
    leak = "one two three four five six seven eight nine ten"
    rows = [(1, plain), (2, plain), (3, f"before it {leak} after it"), (4, "my password: hunter2222 ok"), (5, "123 !"), (6, None)]
    docs = [(k, text, "en", "made up", len(text or "")) for k, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(table_path(folder, "documents"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(table_path(folder, "benchmark"))
    encoded = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in decode_pieces(encoded, piece_model()).collect()}
    assert texts == {1: plain, 3: "before it  after it", 4: "my [secret] ok"}


def test_missing_languages_and_ids_lose_no_document(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [" ".join(f"{name}{k} and" for k in range(40)) for name in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (9, texts[2]), (8, "123 !"), (None, None)]
    docs = [(k, text, None, "made up", len(text or "")) for k, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(table_path(folder, "documents"))
    spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(table_path(folder, "benchmark"))
    got = decode_pieces(corpus_pipeline.run(spark, folder), piece_model()).collect()
    assert sorted((r.text, r.doc_id) for r in got) == sorted(zip(texts, [None, None, 7, 7]))


def test_near_duplicates_keep_every_column(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text, "a", "x"), (2, text, "b", "y"), (3, "", "c", None)], "doc_id long, text string, row string, row_ string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == [(1, text, "a", "x"), (3, "", "c", None)]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []
