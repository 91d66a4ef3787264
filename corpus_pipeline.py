"""From raw documents to training tokens, one stored stage after the other.

Each stage is a function of (spark, documents, source folder).  All but the
last return the columns of ``documents``; ``doc_id`` may be null or repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosspanel.llm.decontaminate import remove_benchmark_passages
from crosspanel.llm.jobs import piece_model
from crosspanel.llm.language import identify_languages, learn
from crosspanel.llm.near_duplicates import near_duplicate_components
from crosspanel.llm.piece_encoding import encode_pieces
from crosspanel.llm.secret_scan import find_secrets, merged_spans
from crosspanel.llm.spans import replace_spans
from crosspanel.llm.tables import stored
from crosspanel.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The text beside all other columns as one key, which the operators hand through."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("doc_id"), "text")


def _rows(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    """Back to the columns of ``docs``, with the length of the text as it is now."""
    given = [F.col("text") if c == "text" else F.col("doc_id")[c].alias(c) for c in docs.columns]
    return keyed.select(*given).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set each document's language; documents without letters, or of which no language has half, go.

    Where no document states its language, none can be learned, and all with letters stay.
    """
    model = learn(docs)
    if not model.langs:
        return _rows(_keyed(docs.where(F.col("text").rlike(r"\p{L}"))), docs)
    found = identify_languages(_keyed(docs), model).where("lang_pred <> 'und' and score >= 0.5")
    return _rows(found.withColumn("doc_id", F.col("doc_id").withField("lang", F.col("lang_pred"))), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80% of its five-word shingles."""
    row = "row"
    while row in docs.columns:
        row += "_"
    # Stored, as the numbers could differ when worked out again.
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_duplicate_components(rows.select(F.col(row).alias("doc_id"), "text"), width=5, percent=80)
    members = rows.select(row, "doc_id").join(groups.select(F.col("doc_id").alias(row), "component_id"), row)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", row)).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out passages of ten words or more that a benchmark item has too."""
    return _rows(remove_benchmark_passages(_keyed(docs), read_table(spark, source_dir, "benchmark"), window=10), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put a mark in the place of every credential."""
    found = find_secrets(_keyed(docs))
    return _rows(found.withColumn("text", replace_spans(F.col("text"), merged_spans(), "[secret]")), docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, one merge in ten skipped."""
    return encode_pieces(docs, piece_model(), dropout=0.1)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
