"""Signed user profiles over tags.

A user's profile is the sum, over the user's training ratings, of the rated
item's unit TF vector, added for a like and subtracted for a dislike.  It is
neither averaged nor IDF-weighted.  Profiles stay long, one row per
(user_id, tag), and are packed per user only for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.functions.ratings import polarity
from dinerec.functions.vectors import ZERO_TOLERANCE, entries_norm, pack_entries, snap_zero
from dinerec.operators.features import wide_names
from dinerec.session import broadcast_if_small


def attach_item_features(train: DataFrame, tf: DataFrame) -> DataFrame:
    """Each training rating with its item's TF vector: one row per rating and tag.

    The TF table is bounded by the catalog, so it is broadcast after a size
    check and the (possibly skewed) rating table is never shuffled for it.
    """
    return train.join(broadcast_if_small(tf), "business_id", "inner").select(
        "review_id", "user_id", "business_id", "stars", "tag", "tf"
    )


def user_profiles(train: DataFrame, tf: DataFrame, threshold: int = 2) -> DataFrame:
    """``(user_id, tag, weight)``: sum of polarity x tf over each user's training rows.

    ``train`` holds integer ``stars``.  A tag the user touched keeps its row
    even when likes and dislikes cancel; magnitudes below 1e-9 are 0.
    """
    rows = attach_item_features(train, tf).select(
        "user_id", "tag", (polarity(F.col("stars"), threshold) * F.col("tf")).alias("w")
    )
    return rows.groupBy("user_id", "tag").agg(snap_zero(F.sum("w")).alias("weight"))


def profile_summary(profiles: DataFrame) -> DataFrame:
    """Per user: ``profile`` (a map of the user's own tags to weights), Euclidean ``norm``, ``n_tags``."""
    packed = profiles.groupBy("user_id").agg(
        pack_entries("tag", "weight").alias("entries"),
        F.count(F.when(F.abs("weight") > ZERO_TOLERANCE, True)).cast("int").alias("n_tags"),
    )
    return packed.select(
        "user_id",
        F.map_from_entries("entries").alias("profile"),
        entries_norm(F.col("entries")).alias("norm"),
        "n_tags",
    )


def drop_empty_profiles(
    summary: DataFrame,
    rule: str = "zero_norm",
    tolerance: float = ZERO_TOLERANCE,
) -> DataFrame:
    """Users whose profile can be scored.

    ``zero_norm`` (default) keeps users whose norm exceeds ``tolerance``.
    ``signed_sum`` keeps users whose summed weights exceed it in magnitude,
    the older rule that also drops profiles whose likes and dislikes
    merely balance out.
    """
    if rule == "zero_norm":
        return summary.where(F.col("norm") > F.lit(tolerance))
    if rule == "signed_sum":
        total = F.aggregate(F.map_values("profile"), F.lit(0.0), lambda acc, w: acc + w)
        return summary.where(F.abs(total) > F.lit(tolerance))
    raise ValueError(f"unknown profile rule: {rule!r}")


def export_profiles(profiles: DataFrame, users: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Wide profile table of ``users``: one column per vocabulary tag (see ``wide_names``), absent tags 0."""
    chosen = profiles.join(broadcast_if_small(users.select("user_id").distinct()), "user_id", "left_semi")
    wide = chosen.groupBy("user_id").pivot("tag", vocabulary).agg(F.first("weight"))
    return wide.toDF("user_id", *wide_names(vocabulary, "user_id")).fillna(0.0)
