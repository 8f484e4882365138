"""Session-level helpers: the shared work folder and size-checked broadcasts.

Everything that must survive the loss of an executor (checkpoints, intermediate
tables, saved models, streaming progress) goes under one shared folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; the helpers
only create a private folder when the session has none configured, which is
the case in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest measured size of a side that is broadcast although the planner cannot estimate it.
BROADCAST_BYTES = 32 << 20


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context).  When neither is set, a local session gets a private folder,
    registered as its checkpoint folder so that ``DataFrame.checkpoint`` works;
    on a cluster, where executors would not see such a folder, this is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _PRIVATE_ROOTS.get(sc.applicationId)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir appends a per-context folder; use its parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="dinerec-shared-")
    root = root.rstrip("/")
    _PRIVATE_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


# Shared roots chosen for sessions that configure none, by application id.
_PRIVATE_ROOTS: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    shared_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/dinerec/{name}/{uuid.uuid4().hex}"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's automatic broadcast threshold in bytes (-1 disables it)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(value).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def measured_bytes(df: DataFrame) -> int:
    """The size of the rows of ``df`` as text, from one aggregation over them."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its size in bytes is checked to be small.

    The optimizer's estimate decides when it is within the session's own
    broadcast threshold; otherwise the rows are measured.  Larger tables, and all
    tables of a session that has switched broadcasts off, are returned unchanged,
    so the planner falls back to a shuffle join with adaptive skew handling.
    """
    threshold = broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return df
    if estimated_bytes(df) <= threshold or measured_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def removed_with_session(spark: SparkSession, folder: str) -> str:
    """Have a folder that this run creates removed when the session's file system closes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path.getParent())
    system.deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the table read back.

    For intermediate results that are read more than once: columnar and compressed,
    safe from lost executors, and removed with the session.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(removed_with_session(spark, path))
