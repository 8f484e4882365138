"""Diagnostics of the inputs the recommenders trust.

``item_popularity`` recounts each catalog restaurant's usable reviews, so the
stored ``review_count`` and ``stars`` that the catalog filter and the
recommendation details rely on can be compared with the review feed.
``user_coverage`` tells, for each requested user, whether the content and
collaborative models can serve them, which explains empty recommendations
(unknown ids, typed variants, inactive users).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.session import broadcast_if_small


def item_popularity(catalog: DataFrame, catalog_ratings: DataFrame) -> DataFrame:
    """Per catalog item: stored count and stars beside recounted ones.

    ``catalog_ratings`` holds usable in-catalog ratings with integer stars.
    Items without ratings keep a row with zero counts and NULL means.
    """
    counts = catalog_ratings.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_reviewers"),
        F.avg(F.col("stars").cast("double")).alias("mean_stars"),
    )
    return (
        catalog.select("business_id", "review_count", F.col("stars").alias("stored_stars"))
        .join(counts, "business_id", "left")
        .select(
            "business_id",
            "review_count",
            F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
            F.coalesce("n_reviewers", F.lit(0)).cast("bigint").alias("n_reviewers"),
            "stored_stars",
            "mean_stars",
        )
    )


def user_coverage(
    requests: DataFrame,
    reviews: DataFrame,
    catalog_ratings: DataFrame,
    factor_users: DataFrame,
    profile_users: DataFrame,
) -> DataFrame:
    """Per distinct requested user id: review counts and which models can serve it.

    ``factor_users`` and ``profile_users`` list the user ids with an ALS
    factor and with a usable content profile.  Ids are matched exactly.
    """
    targets = broadcast_if_small(requests.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    any_reviews = (
        reviews.join(targets, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    in_catalog = (
        catalog_ratings.join(targets, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_catalog_ratings"))
    )
    factors = factor_users.select("user_id").distinct().withColumn("has_factor", F.lit(True))
    profiles = profile_users.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    return (
        targets.join(any_reviews, "user_id", "left")
        .join(in_catalog, "user_id", "left")
        .join(factors, "user_id", "left")
        .join(profiles, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
            F.coalesce("n_catalog_ratings", F.lit(0)).cast("bigint").alias("n_catalog_ratings"),
            F.coalesce("has_factor", F.lit(False)).alias("has_factor"),
            F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        )
    )
