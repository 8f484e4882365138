"""Rating preparation: catalog restriction, truncation, activity filter, split.

A rating is a review row with a user, a business and stars.  Repeated
deliveries of a review and repeat reviews of one business are all kept and
all counted, as the recommenders have always counted them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.functions.ratings import SPLIT_SEED, TRAIN_PERCENT, hash_bucket, polarity, truncate_stars
from dinerec.session import broadcast_if_small

# Users need at least this many in-catalog rating rows to be modelled.
MIN_USER_RATINGS = 5


def cast_ratings(reviews: DataFrame) -> DataFrame:
    """review_id, user_id, business_id and stars truncated toward zero to INT."""
    return reviews.select(
        "review_id", "user_id", "business_id", truncate_stars(F.col("stars")).alias("stars")
    )


def usable_ratings(reviews: DataFrame) -> DataFrame:
    """Rows that can be used as ratings: user, business and stars all present."""
    return reviews.where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").isNotNull()
    )


def restrict_to_catalog(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews whose business_id is a catalog business, each kept once.

    The catalog side is broadcast when its size is checked to be small; the
    semi join then needs no shuffle of the review feed, so a restaurant that
    draws a large share of all reviews cannot skew a join task.
    """
    ids = broadcast_if_small(catalog.select("business_id").where(F.col("business_id").isNotNull()))
    return reviews.join(ids, "business_id", "left_semi").select(*reviews.columns)


def attach_item_index(reviews: DataFrame, item_index: DataFrame) -> DataFrame:
    """Each review of a catalog item with the item's integer ``bid``."""
    return reviews.join(broadcast_if_small(item_index), "business_id", "inner").select(
        *reviews.columns, "bid"
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """``(user_id, n_ratings)``: rating rows per user, repeats included.

    Counting is a partial (map-side) aggregate, so a very active user costs
    one row per map task in the shuffle.
    """
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def keep_active_users(ratings: DataFrame, min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """All rows of users with at least ``min_ratings`` rating rows, in one pass.

    The active-user list is broadcast when its size is checked to be small,
    so the rating rows are not shuffled by user and the most active
    reviewer's rows never gather in one task; beyond the limit the semi join
    shuffles and adaptive execution splits a skewed user partition.
    """
    active = ratings_per_user(ratings).where(F.col("n_ratings") >= min_ratings).select("user_id")
    return ratings.join(broadcast_if_small(active), "user_id", "left_semi").select(*ratings.columns)


def split_ratings(
    ratings: DataFrame,
    seed: int = SPLIT_SEED,
    train_percent: int = TRAIN_PERCENT,
    method: str = "hash",
) -> DataFrame:
    """Add ``bucket`` (0-99) and ``is_train`` (bucket below ``train_percent``).

    ``method='hash'`` derives the bucket from review_id alone, so the split is
    the same whatever the partitioning, order or number of runs, and repeated
    rows share a side.  ``method='random'`` draws it per row from a seeded
    uniform, like ``randomSplit``: reproducible only for the same partitioning.
    """
    if method == "hash":
        bucket = hash_bucket(F.col("review_id"), seed)
    elif method == "random":
        bucket = F.floor(F.rand(seed) * 100).cast("int")
    else:
        raise ValueError(f"unknown split method: {method!r}")
    return ratings.withColumn("bucket", bucket).withColumn(
        "is_train", F.col("bucket") < F.lit(train_percent)
    )


def rating_polarity(ratings: DataFrame, threshold: int = 2) -> DataFrame:
    """review_id, integer stars and polarity (+1 above ``threshold``, else -1)."""
    stars = truncate_stars(F.col("stars"))
    return (
        ratings.where(F.col("stars").isNotNull())
        .select("review_id", stars.alias("stars"))
        .withColumn("polarity", polarity(F.col("stars"), threshold))
    )


def user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs the given users have rated."""
    targets = broadcast_if_small(users.select("user_id").where(F.col("user_id").isNotNull()).distinct())
    return ratings.join(targets, "user_id", "left_semi").select("user_id", "business_id").distinct()


def keep_rated_items(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Items that still have a rating, with ``n_ratings`` their rating rows."""
    per_item = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return items.select("business_id").join(per_item, "business_id", "inner")


def target_users(requests: DataFrame) -> DataFrame:
    """Distinct non-null user ids of a request table, matched later exactly as typed."""
    return requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()
