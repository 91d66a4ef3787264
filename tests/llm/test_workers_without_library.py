"""Executors need no installed copy of the library: task functions travel by value."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[2]

SCRIPT = """
import sys
from pyspark.sql import SparkSession

spark = (
    SparkSession.builder.master("local[*]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate()
)
sys.path.insert(0, sys.argv[1])  # for this process alone
import corpus_pipeline
from crosspanel.llm import jobs

def missing(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"missing": [importlib.util.find_spec("crosspanel") is None]})

assert spark.range(1).mapInArrow(missing, "missing boolean").first().missing
for job in (
    jobs.archived_pages, jobs.document_pieces, jobs.near_duplicates, jobs.benchmark_overlap, jobs.secrets_found,
    jobs.toxic_documents, jobs.document_shards, jobs.document_languages, jobs.similar_vectors,
    jobs.documents_for_items, jobs.packed_documents, corpus_pipeline.run,
):
    assert job(spark, sys.argv[2]).count() > 0, job
print("all jobs ran")
"""


def test_all_jobs_run(tmp_path, sf0001):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = [sys.executable, "-c", SCRIPT, str(ROOT), sf0001, str(tmp_path / "shared")]
    done = subprocess.run(run, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900)
    assert "all jobs ran" in done.stdout, done.stderr[-3000:]
