"""Cosine scoring of (user, item) pairs, and pairing users with items in blocks.

Scores need each pair's two whole vectors: the item's TF-IDF entries (a short
array, bounded by the tags of one item) and the user's profile (a map of the
user's own tags).  Both are packed once, so scoring a pair is one expression
evaluated in the JVM, with no per-tag join and no Python.

Candidates are formed in blocks: items are packed into blocks of bounded size,
and a user meets a block in one row that also holds the user's rated items of
that block.  A top-k ranking scores, sorts and cuts inside that row, so only
``k`` items per user and block are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerec.functions.vectors import entries_norm, pack_entries, snap_zero, sparse_dot
from dinerec.session import broadcast_if_small

# Expected items of one block, and users that meet a block in one task.
BLOCK_ITEMS = 1024
BLOCK_USERS = 4096
# Expected pairs that one task lists.
TASK_PAIRS = 1 << 22


def pack_item_vectors(vectors: DataFrame) -> DataFrame:
    """``(business_id, entries, item_norm)`` from long ``(business_id, tag, weight)`` rows."""
    return (
        vectors.groupBy("business_id")
        .agg(pack_entries("tag", "weight").alias("entries"))
        .withColumn("item_norm", entries_norm(F.col("entries")))
    )


def with_scores(pairs: DataFrame) -> DataFrame:
    """Add ``dot``, ``cos`` and ``prediction`` to pairs carrying both packed vectors.

    ``pairs`` needs ``entries`` (tag, weight), ``item_norm``, ``profile``
    (a map of tags to weights) and ``profile_norm``.
    A pair sharing no tag has dot 0 and prediction exactly 3.0; a zero item
    norm gives a NULL cosine.
    """
    dot = snap_zero(sparse_dot(F.col("entries"), F.col("profile")))
    cos = snap_zero(F.try_divide(F.col("dot"), F.col("item_norm") * F.col("profile_norm")))
    return (
        pairs.withColumn("dot", dot)
        .withColumn("cos", cos)
        .withColumn("prediction", rescale(F.col("cos")))
    )


def rescale(cos, lo: float = 1.0, hi: float = 5.0):
    """Map a cosine in [-1, 1] linearly onto [lo, hi]: ``3 + 2 cos`` for the 1-5 scale."""
    return F.lit((lo + hi) / 2.0) + F.lit((hi - lo) / 2.0) * cos


def pair_vectors(pairs: DataFrame, profiles: DataFrame, items: DataFrame) -> DataFrame:
    """Attach the packed profile and item vector to each pair and score it.

    ``profiles`` is ``(user_id, profile, norm)``, ``items`` is
    ``(business_id, entries, item_norm)``.  Pairs whose user has no profile
    drop out.  The item table is bounded by the catalog and is broadcast
    after a size check.
    """
    users = profiles.select("user_id", "profile", F.col("norm").alias("profile_norm"))
    joined = pairs.join(broadcast_if_small(items), "business_id", "inner").join(
        users, "user_id", "inner"
    )
    return with_scores(joined)


def cosine_scores(scored: DataFrame) -> DataFrame:
    """``(user_id, business_id, cos)`` with NULL (zero item norm) pairs dropped."""
    return scored.where(F.col("cos").isNotNull()).select("user_id", "business_id", "cos")


def rescale_scores(cosines: DataFrame) -> DataFrame:
    """``(user_id, business_id, prediction)`` with ``prediction = 3 + 2 cos``."""
    return cosines.select("user_id", "business_id", rescale(F.col("cos")).alias("prediction"))


def pair_with_blocks(
    users: DataFrame,
    items: DataFrame,
    history: DataFrame | None = None,
    seen_column: str = "business_id",
    block_by_block: bool = False,
) -> DataFrame:
    """Every user row with every block of items: the columns of ``users``, ``items`` and ``seen``.

    ``items`` (with ``business_id``) are hashed into blocks of about
    ``BLOCK_ITEMS``; ``seen`` holds the items of the block that ``history``
    (user_id, business_id) has for the user, so no array grows with the catalog;
    ``seen_column`` names another column of ``history`` to hold instead.
    Users and blocks meet on the block and a hash of the user, so neither a large
    catalog nor many users pile up under one key.  With ``block_by_block`` a task goes
    through one block after the other, so written pairs repeat few ids at a time and
    take a fraction of the space.
    """
    n_items, n_users = items.count(), users.count()
    blocks = -(-n_items // BLOCK_ITEMS) or 1
    buckets = -(-n_users // BLOCK_USERS) or 1
    block = F.pmod(F.xxhash64("business_id"), F.lit(blocks)).alias("_block")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    packed = (
        items.groupBy(block)
        .agg(F.collect_list(F.struct(*items.columns)).alias("items"))
        .withColumn("_bucket", numbers(buckets))
    )
    keyed = users.withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets))).withColumn("_block", numbers(blocks))
    nothing = F.array().cast(T.ArrayType((items if history is None else history).schema[seen_column].dataType))
    if history is None:
        keyed = keyed.withColumn("seen", nothing)
    else:
        seen = history.groupBy("user_id", block).agg(F.collect_set(seen_column).alias("seen"))
        keyed = keyed.join(seen, ["user_id", "_block"], "left").withColumn("seen", F.coalesce("seen", nothing))
    if block_by_block:
        tasks = max(users.sparkSession.sparkContext.defaultParallelism, n_items * n_users // TASK_PAIRS)
        keyed = keyed.repartition(tasks, "_block", "_bucket")
        packed = packed.repartition(tasks, "_block", "_bucket").hint("merge")
    return keyed.join(packed, ["_block", "_bucket"]).drop("_block", "_bucket")


def unseen_items() -> Column:
    """The items of a block row that its user has not rated."""
    unseen = F.filter("items", lambda item: ~F.array_contains(F.col("seen"), item["business_id"]))
    return F.when(F.size("seen") == 0, F.col("items")).otherwise(unseen)


def candidate_pairs(users: DataFrame, items: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Every (user row, item row) combination that ``history`` does not hold."""
    rows = pair_with_blocks(users, items, history, block_by_block=True).select(*users.columns, F.explode(unseen_items()).alias("_item"))
    return rows.select(*users.columns, "_item.*")


def cosine_predictions(items: Column, scale: Callable[[Column], Column] = rescale) -> Column:
    """``(business_id, prediction)`` of packed items for the row's ``profile`` and ``profile_norm``, as ``with_scores``.

    ``scale`` maps the cosine to the prediction.  Each step is an array of its own,
    so no dot product is computed twice.
    """
    dots = F.transform(
        items, lambda i: F.struct(i["business_id"].alias("business_id"), i["item_norm"].alias("norm"), sparse_dot(i["entries"], F.col("profile")).alias("dot"))
    )
    cosines = F.transform(
        dots,
        lambda i: F.struct(i["business_id"].alias("business_id"), (snap_zero(i["dot"]) / (i["norm"] * F.col("profile_norm"))).alias("cos")),
    )
    return F.transform(cosines, lambda i: F.struct(i["business_id"].alias("business_id"), scale(snap_zero(i["cos"])).alias("prediction")))


def best_of_blocks(
    pairs: DataFrame,
    predict: Callable[[Column], Column],
    k: int,
    decimals: int | None,
    also: Sequence[str] = (),
) -> DataFrame:
    """``(user_id, business_id, prediction, *also)``: the ``k`` best unseen items of every block row.

    ``predict`` turns an array of items into ``(business_id, prediction, *also)``.  The
    order is that of the final ranking, so a user's overall best ``k`` are among
    these rows, ties included.
    """
    columns = ("business_id", "prediction", *also)
    key = lambda i: -(i["prediction"] if decimals is None else F.round(i["prediction"], decimals))
    ordered = F.array_sort(
        F.transform(
            predict(unseen_items()),
            lambda i: F.struct(key(i).alias("key"), *(i[name].alias(name) for name in columns)),
        )
    )
    return pairs.select("user_id", F.explode(F.slice(ordered, 1, k)).alias("_best")).select(
        "user_id", *(f"_best.{name}" for name in columns)
    )
