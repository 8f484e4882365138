"""Column expressions over ratings: truncation, polarity and the hash split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the train/test split and the share of buckets that go to train.
SPLIT_SEED = 42
TRAIN_PERCENT = 80
# Salt of the cross-validation folds, different from the split seed so that
# fold membership is independent of the train/test side.
FOLD_SEED = 7


def truncate_stars(stars: Column) -> Column:
    """Stars truncated toward zero to INT (2.9 -> 2, -1.0 -> -1); NULL stays NULL."""
    return stars.try_cast("int")


def polarity(stars_int: Column, threshold: int = 2) -> Column:
    """+1 for a like (integer stars above ``threshold``), otherwise -1."""
    return F.when(stars_int > threshold, F.lit(1)).otherwise(F.lit(-1))


def hash_bucket(key: Column, seed: int = SPLIT_SEED, buckets: int = 100) -> Column:
    """Deterministic bucket of ``key``: the first 32 bits of md5('<seed>:' || key) mod ``buckets``.

    The bucket depends only on the key, so repeated rows share a side and the
    result does not change with partitioning, order or time.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(buckets)).cast("int")


def is_train(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """True when the key's bucket falls in the training share."""
    return hash_bucket(key, seed) < F.lit(train_percent)
