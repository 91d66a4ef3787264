"""Jobs over the landed text tables; each takes (spark, source folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosspanel.llm.decontaminate import find_benchmark_passages
from crosspanel.llm.language import identify_languages, learn
from crosspanel.llm.lexical_search import search_documents
from crosspanel.llm.near_duplicates import near_duplicate_components
from crosspanel.llm.neighbours import nearest_neighbours
from crosspanel.llm.packing import cut_documents, pack_pieces
from crosspanel.llm.piece_encoding import encode_pieces
from crosspanel.llm.secret_scan import find_secrets
from crosspanel.llm.shards import assign_shards
from crosspanel.llm.toxicity import fit_chain, predict_chain
from crosspanel.llm.web_archives import page_of, read_archives, write_archives
from crosspanel.sources.tables import read_table


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles; the first of each group is kept."""
    return near_duplicate_components(read_table(spark, source_dir, "documents"), width=3, percent=85)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many of its words stand inside a passage of ten words that a benchmark item has too."""
    found = find_benchmark_passages(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), window=10
    )
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many credentials of each known form it holds, and where all findings stand."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model learned from two thirds of the labelled documents.

    The last third, chosen by doc_id, is ``held_out`` to measure accuracy.
    """
    documents = read_table(spark, source_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document with one merge in ten skipped, and state whether it decodes to the same text."""
    return encode_pieces(read_table(spark, source_dir, "documents"), piece_model(model_path), dropout=0.1)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all pages into web archives and list what the archives' records say about each page."""
    records = read_archives(write_archives(read_table(spark, source_dir, "pages")), payloads=False)
    return records.select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark toxic documents with a chain that first judges quality, fitted on a bounded sample of the labels."""
    documents, categories = read_table(spark, source_dir, "documents"), ["quality", "toxic"]
    chain = fit_chain(documents, read_table(spark, source_dir, "labels"), categories)
    return predict_chain(documents, chain, categories)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 24 shuffled shards whose row counts differ by one at most."""
    dealt = assign_shards(read_table(spark, source_dir, "documents"), shards=24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=50)


def word_tokenizer(path: str | None = None) -> bytes:
    """Content of a tokenizers JSON file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_bytes()


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = cut_documents(read_table(spark, source_dir, "documents"), word_tokenizer(tokenizer_path), capacity=2048)
    return pack_pieces(pieces.drop("token_ids"), capacity=2048)
