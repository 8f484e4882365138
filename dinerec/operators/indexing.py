"""Dense 0-based integer ids for users and items, built without the driver.

MLlib's ``StringIndexer`` collects every label to the driver, and a global
``row_number()`` runs in a single task.  ``dense_index`` instead sorts with a
range shuffle, fixes the sorted table with a checkpoint, counts the rows of
each sorted partition (one small row per partition), and adds each
partition's running offset to the row's position inside it.  The order is the
one ``StringIndexer`` uses: frequency descending, then label ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerec.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def dense_index(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row of ``df`` in ``order``.

    ``order`` must be a total order over the rows of ``df`` (end it with a
    unique key) so that the positions are reproducible.
    """
    ordered = materialize(
        df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sorted table: a bounded, broadcastable table.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + local).cast("int"))
        .drop("_pos", "_part", "_offset")
    )


def index_items(catalog: DataFrame) -> DataFrame:
    """``(business_id, bid)``: catalog ids numbered in ascending binary order."""
    ids = catalog.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return dense_index(ids, [F.col("business_id").asc()], "bid").select("business_id", "bid")


def index_users(ratings: DataFrame) -> DataFrame:
    """``(user_id, n_ratings, uid)``: users by rating rows descending, then id ascending.

    ``ratings`` holds one row per rating (repeats count); user 0 is the most
    active one.
    """
    counts = (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )
    return dense_index(
        counts, [F.col("n_ratings").desc(), F.col("user_id").asc()], "uid"
    ).select("user_id", "n_ratings", "uid")


def top_user(user_index: DataFrame) -> DataFrame:
    """The user with index 0, the most active one, as a one-column table."""
    return user_index.where(F.col("uid") == 0).select("user_id")
