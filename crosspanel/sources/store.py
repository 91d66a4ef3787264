"""Stored stages in the cluster's shared folder.

Long jobs write their intermediate tables (panels, the cross-section, the
feature table) once and read them back on a rerun, so that a stopped run
resumes from its last finished stage.  The folder is the one the cluster names
in ``spark.checkpoint.dir``; it must be visible to every executor (HDFS, S3,
a shared mount).

Every write goes to a fresh attempt folder and counts only once Spark's
committer has written its ``_SUCCESS`` marker.  A run that stops half way
leaves an attempt without the marker, which readers ignore; nothing is ever
overwritten or deleted, so a rerun can neither lose nor double rows.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored stages, read from the session.

    ``spark.checkpoint.dir`` wins; otherwise the folder given to
    ``SparkContext.setCheckpointDir``.  There is no local fallback: a folder on
    one machine is invisible to the other executors.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    raise ValueError(
        "stored stages need a shared folder: set spark.checkpoint.dir "
        "(or call SparkContext.setCheckpointDir) to a path every executor can reach"
    )


def optional_store(spark: SparkSession) -> "StageStore | None":
    """A stage store in the session's shared folder, or None when it names none.

    Without a store, stages are recomputed from the landed tables each time:
    results are the same, only the reuse across jobs and reruns is lost.
    """
    try:
        return StageStore(spark)
    except ValueError:
        return None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(hpath)]
    return sorted(name for name, is_dir in found if is_dir and name.startswith(prefix))


def _complete_children(spark: SparkSession, path: str, prefix: str, marker: str = "_SUCCESS") -> list[str]:
    """Those of ``_children`` that hold ``marker``."""
    fs, _ = _fs(spark, path)
    held = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [name for name in _children(spark, path, prefix) if fs.exists(held(f"{path}/{name}/{marker}"))]


def files_digest(spark: SparkSession, *paths: str) -> str:
    """Digest of the files under some paths: their paths, lengths and modification times.

    It changes whenever data lands, so what was stored from the earlier files
    is not taken for the result of the new ones.
    """
    found = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def _code_digest() -> str:
    """Digest of the library's source, so a stage stored by other code is never reused."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha256()
    for path in sorted(root.rglob("*.py")) + sorted(root.rglob("*.sql")):
        h.update(path.relative_to(root).as_posix().encode("utf-8"))
        h.update(path.read_bytes())
    return h.hexdigest()[:16]


CODE_DIGEST = _code_digest()


def stage_key(**params) -> str:
    """Short stable digest of a stage's parameters, its input folder and the library code."""
    text = json.dumps({"code": CODE_DIGEST, **params}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


class StageStore:
    """Write-once stages under ``<shared dir>/crosspanel/stages``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_dir(spark)).rstrip("/") + "/crosspanel"

    def stage_path(self, stage: str, **params) -> str:
        return f"{self.root}/stages/{stage}/{stage_key(**params)}"

    def find(self, stage: str, **params) -> str | None:
        """Path of a finished attempt of the stage, or None."""
        base = self.stage_path(stage, **params)
        done = _complete_children(self.spark, base, "attempt=")
        return f"{base}/{done[0]}" if done else None

    def materialize(
        self,
        stage: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
        **params,
    ) -> DataFrame:
        """Read the stored stage if a finished attempt exists, else build, write and read it."""
        found = self.find(stage, **params)
        if found is None:
            found = f"{self.stage_path(stage, **params)}/attempt={uuid.uuid4().hex}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(found)
        return self.spark.read.parquet(found)


    def materialize_csv(
        self,
        stage: str,
        build: Callable[[], DataFrame],
        schema,
        **params,
    ) -> DataFrame:
        """Like ``materialize``, as a headed CSV folder read back with a declared schema."""
        from crosspanel.sources.csv import read_csv, write_csv

        found = self.find(stage, **params)
        if found is None:
            found = f"{self.stage_path(stage, **params)}/attempt={uuid.uuid4().hex}"
            write_csv(build(), found)
        return read_csv(self.spark, found, schema)


class BatchTable:
    """A table kept as one folder per merged batch.

    Each batch writes only its own rows, to a folder named after its id, and a
    write counts once Spark's ``_SUCCESS`` marker exists.  Batches never touch
    each other, so writers may run side by side; a batch that was written twice
    is read once.  Which of several rows of a key is current is up to the
    reader.
    """

    FORMAT = 2

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.path = (root or shared_dir(spark)).rstrip("/") + f"/crosspanel/tables/format={self.FORMAT}/{name}"

    def _folder(self, batch_id: str) -> str:
        return "batch_" + hashlib.sha256(batch_id.encode("utf-8")).hexdigest()[:32]

    def has(self, batch_id: str) -> bool:
        return bool(_complete_children(self.spark, f"{self.path}/{self._folder(batch_id)}", "attempt_"))

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch's rows, unless a finished write of the same batch exists."""
        if not self.has(batch_id):
            df.write.mode("errorifexists").parquet(f"{self.path}/{self._folder(batch_id)}/attempt_{uuid.uuid4().hex}")

    def batches(self) -> dict[str, str]:
        """Folder name of every finished batch and the path of its first finished write."""
        out = {}
        for name in _children(self.spark, self.path, "batch_"):
            done = _complete_children(self.spark, f"{self.path}/{name}", "attempt_")
            if done:
                out[name] = f"{self.path}/{name}/{done[0]}"
        return out

    def read(self) -> DataFrame | None:
        """All rows of all batches, or None when there is none."""
        paths = [path for _, path in sorted(self.batches().items())]
        return self.spark.read.parquet(*paths) if paths else None
