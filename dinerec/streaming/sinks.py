"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Each micro-batch is written to ``<out>/batch_id=<n>/attempt=<uuid>``: a
replayed batch (after a restart) writes a new attempt folder and never
deletes anything.  Replays of one batch produce the same rows, so readers
either keep the latest value per key (for running aggregates) or drop
duplicate keys (for per-request answers).

Running aggregates also get snapshots, the latest value per key up to a batch,
under ``<out>/_snapshots``.  Readers start from the newest complete snapshot and
read only later batches, so reading does not slow down as batches add up.  Batch
folders that a snapshot covers are never read again and may be removed by a
retention rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerec.sources.models import path_exists, subfolders

# Batches after which a new snapshot is written.
SNAPSHOT_BATCHES = 20


def batch_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch under ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.parquet(f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def read_batches(spark: SparkSession, out_dir: str, schema_ddl: str) -> DataFrame:
    """All rows written by ``batch_writer`` with their ``batch_id``."""
    return spark.read.schema(f"{schema_ddl}, batch_id BIGINT, attempt STRING").parquet(out_dir)


def _newest_snapshot(spark: SparkSession, out_dir: str) -> tuple[str | None, int]:
    """Folder and last batch of the newest complete snapshot; (None, -1) without one."""
    for folder in reversed(subfolders(spark, f"{out_dir}/_snapshots")):
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder, int(folder.rsplit("/", 1)[1].split("-")[0])
    return None, -1


def read_latest(spark: SparkSession, out_dir: str, schema_ddl: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current value columns of each key, from the newest snapshot and the batches after it."""
    snapshot, through = _newest_snapshot(spark, out_dir)
    rows = read_batches(spark, out_dir, schema_ddl).where(F.col("batch_id") > through).drop("attempt")
    if snapshot:
        covered = spark.read.schema(schema_ddl).parquet(snapshot)
        rows = rows.unionByName(covered.withColumn("batch_id", F.lit(through).cast("long")))
    return latest_per_key(rows, keys, values)


def snapshot_if_due(spark: SparkSession, out_dir: str, schema_ddl: str, keys: list[str], values: list[str]) -> None:
    """Write a snapshot when ``SNAPSHOT_BATCHES`` batches have come since the last one.

    Call it while no batch is being written; every batch in ``out_dir`` must be complete.
    """
    names = (folder.rsplit("/", 1)[1] for folder in subfolders(spark, out_dir))
    last = max((int(name.split("=")[1]) for name in names if name.startswith("batch_id=")), default=-1)
    if last - _newest_snapshot(spark, out_dir)[1] >= SNAPSHOT_BATCHES:
        path = f"{out_dir}/_snapshots/{last:012d}-{uuid.uuid4().hex}"
        read_latest(spark, out_dir, schema_ddl, keys, values).write.parquet(path)


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key as of its most recent batch."""
    aggs = [F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    return rows.groupBy(*keys).agg(*aggs)
