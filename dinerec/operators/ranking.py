"""Per-user ranking, top-k, item details and the tag mix of recommendations.

Items with the same tags always tie on score, so ranks use a deterministic
tie-break: the prediction rounded to 6 decimals, descending, then
``business_id`` ascending.  Ranking is a window partitioned by user; a
``rank <= k`` filter lets Spark cut each user to k rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerec.functions.tags import STOP_TAGS, tag_tokens
from dinerec.session import broadcast_if_small

# Recommendations per user: 20 are analysed (10 are shown).
TOP_K = 20
SCORE_DECIMALS = 6


def rank_order(score: str = "prediction", decimals: int | None = SCORE_DECIMALS) -> list[Column]:
    """Sort keys: rounded score descending, then business_id ascending."""
    key = F.round(F.col(score), decimals) if decimals is not None else F.col(score)
    return [key.desc(), F.col("business_id").asc()]


def rank_scores(scores: DataFrame, score: str = "prediction", decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """Add ``rank``, each user's 1-based position by ``rank_order``."""
    window = Window.partitionBy("user_id").orderBy(*rank_order(score, decimals))
    return scores.withColumn("rank", F.row_number().over(window))


def top_k(ranked: DataFrame, k: int | Column = TOP_K) -> DataFrame:
    """Rows whose ``rank`` is at most ``k`` (a number or a per-row column)."""
    limit = k if isinstance(k, Column) else F.lit(k)
    return ranked.where(F.col("rank") <= limit)


def attach_item_details(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add name, stored review_count, categories and the item's own stars as business_rating."""
    details = catalog.select(
        "business_id", "name", "review_count", F.col("stars").alias("business_rating"), "categories"
    )
    return ranked.join(broadcast_if_small(details), "business_id", "inner")


def recommended_tag_counts(recommendations: DataFrame, stop_tags: Sequence[str] = STOP_TAGS) -> DataFrame:
    """``(user_id, tag, n)``: tag occurrences over each user's recommended rows.

    Unlike item tag sets, a tag repeated within one business counts each time
    and the empty token counts as the tag ''.
    """
    tokens = recommendations.select("user_id", F.explode(tag_tokens(F.col("categories"))).alias("tag"))
    if stop_tags:
        tokens = tokens.where(~F.col("tag").isin(*stop_tags))
    return tokens.groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n"))
