"""Saving and loading a factor model together with its id dictionaries.

A saved model is a folder of versions::

    <path>/<version>/model   the ALSModel (MLlib format)
    <path>/<version>/users   user dictionary (key STRING, idx INT), Parquet
    <path>/<version>/items   item dictionary (key STRING, idx INT), Parquet
    <path>/<version>/grid    optional tuning table, Parquet
    <path>/CURRENT           names the complete version, written last

A save writes a new version and then points to it, so an interrupted save, also
one that overwrites, leaves the previous model in place.

Saving to an existing path fails unless ``overwrite=True``.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CURRENT = "CURRENT"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a save into ``path`` ran to its end."""
    return path_exists(spark, f"{path}/{_CURRENT}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly under ``path``, sorted by name; empty if absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    statuses = [st for st in fs.listStatus(hpath) if st.isDirectory()]
    return [str(st.getPath().toString()) for st in sorted(statuses, key=lambda st: str(st.getPath().getName()))]


def _point_to(spark: SparkSession, path: str, version: str) -> None:
    fs, hpath = _fs_path(spark, f"{path}/{_CURRENT}")
    out = fs.create(hpath, True)
    out.writeUTF(version)
    out.close()


def _current(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, f"{path}/{_CURRENT}")
    stream = fs.open(hpath)
    version = stream.readUTF()
    stream.close()
    return f"{path}/{version}"


@dataclass
class SavedModel:
    """A factor model with its dictionaries, as read back from storage."""

    model: ALSModel
    users: DataFrame  # key, idx
    items: DataFrame  # key, idx
    grid: DataFrame | None


def save_model(
    model: ALSModel,
    user_index: DataFrame,
    item_index: DataFrame,
    path: str,
    grid: DataFrame | None = None,
    overwrite: bool = False,
) -> None:
    """Write the model, both dictionaries and the optional tuning table under ``path``.

    ``user_index`` is (user_id, uid), ``item_index`` is (business_id, bid).
    Raises ``FileExistsError`` if ``path`` exists and ``overwrite`` is false.
    """
    spark = user_index.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"model path already exists: {path}")
    version = uuid.uuid4().hex
    folder = f"{path}/{version}"
    model.write().save(f"{folder}/model")
    user_index.select(F.col("user_id").alias("key"), F.col("uid").alias("idx")).write.parquet(f"{folder}/users")
    item_index.select(F.col("business_id").alias("key"), F.col("bid").alias("idx")).write.parquet(f"{folder}/items")
    if grid is not None:
        grid.write.parquet(f"{folder}/grid")
    _point_to(spark, path, version)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Read back what ``save_model`` wrote."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete saved model at {path}")
    path = _current(spark, path)
    grid = spark.read.parquet(f"{path}/grid") if path_exists(spark, f"{path}/grid") else None
    return SavedModel(
        model=ALSModel.load(f"{path}/model"),
        users=spark.read.parquet(f"{path}/users"),
        items=spark.read.parquet(f"{path}/items"),
        grid=grid,
    )


def factor_rows(saved: SavedModel) -> DataFrame:
    """``(side, id, idx, features)``: factors labelled with their string ids."""
    users = saved.model.userFactors.join(saved.users, saved.model.userFactors["id"] == saved.users["idx"]).select(
        F.lit("user").alias("side"), F.col("key").alias("id"), F.col("idx").cast("int").alias("idx"), "features"
    )
    items = saved.model.itemFactors.join(saved.items, saved.model.itemFactors["id"] == saved.items["idx"]).select(
        F.lit("item").alias("side"), F.col("key").alias("id"), F.col("idx").cast("int").alias("idx"), "features"
    )
    return users.unionByName(items)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the size and modification time of everything under ``paths``.

    Used to key saved models by the data they were trained on, so a job can
    reuse a model trained on unchanged inputs and retrains after any change.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        qualified = fs.makeQualified(hpath)
        digest.update(str(qualified.toString()).encode())
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            entries = []
            while files.hasNext():
                status = files.next()
                entries.append((str(status.getPath().toString()), int(status.getLen()), int(status.getModificationTime())))
            for entry in sorted(entries):
                digest.update(repr(entry).encode())
    return digest.hexdigest()
