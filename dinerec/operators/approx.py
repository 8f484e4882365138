"""Approximate statistics that stay cheap at any scale.

Distinct reviewers per item use HyperLogLog++ sketches (``approx_count_distinct``)
merged across tasks, so no per-item set of user ids is ever built.
Activity quantiles use Spark's ``percentile_approx`` (a mergeable quantile
summary) instead of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the reviewer-count sketch.
REVIEWERS_RSD = 0.01
# Quantiles of user activity that guide the choice of the activity threshold.
ACTIVITY_QUANTILES = (0.5, 0.75, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_reviewers_per_item(reviews: DataFrame, rsd: float = REVIEWERS_RSD) -> DataFrame:
    """``(business_id, reviewers)``: estimated distinct non-null user_id per item."""
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reviewers")
    )


def approx_activity_quantiles(
    counts: DataFrame,
    quantiles: Sequence[float] = ACTIVITY_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``(q, value)``: approximate quantiles of ``n_ratings`` over users."""
    qs = [float(q) for q in quantiles]
    values = F.percentile_approx("n_ratings", qs, accuracy)
    return counts.agg(values.alias("values")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))).alias("p")
    ).select(F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("bigint").alias("value"))
