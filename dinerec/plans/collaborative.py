"""The collaborative recommender: prepared ratings, a tuned ALS model, scoring.

``prepare_ratings`` gives the indexed, split rating table both training and
scoring read.  ``train_and_save`` tunes the grid on its training rows, refits
the best point and saves it with the id dictionaries; scoring jobs load the
saved model instead of training again.  Recommendations score every unseen
catalog item that has a factor, for each target user with a factor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.functions.vectors import float_dot
from dinerec.operators import als, factor_lists, indexing, ranking, ratings, scoring
from dinerec.operators import catalog as cat
from dinerec.operators.als import GRID_SCHEMA
from dinerec.operators.metrics import regression_metrics
from dinerec.session import broadcast_if_small, materialize
from dinerec.sources import models


@dataclass
class PreparedRatings:
    """The indexed rating table and the two dictionaries it was built with."""

    ratings: DataFrame  # review_id, user_id, uid, business_id, bid, stars, is_train
    user_index: DataFrame  # user_id, n_ratings, uid (before the activity filter)
    item_index: DataFrame  # business_id, bid (whole catalog)
    catalog: DataFrame


def prepare_ratings(
    items: DataFrame,
    reviews: DataFrame,
    min_ratings: int = ratings.MIN_USER_RATINGS,
) -> PreparedRatings:
    """Usable in-catalog ratings of active users, with uid, bid and the split flag.

    Users are indexed before the activity filter, so remaining uids may have
    gaps; items are indexed over the whole catalog.
    """
    catalog = cat.select_catalog(items)
    item_index = indexing.index_items(catalog)
    # The rows feed the user index, the activity counts and the final table:
    # store them once so the review feed is scanned once.
    rows = materialize(ratings.cast_ratings(ratings.restrict_to_catalog(ratings.usable_ratings(reviews), catalog)))
    user_index = indexing.index_users(rows)
    active = ratings.keep_active_users(rows, min_ratings)
    indexed = active.join(broadcast_if_small(user_index.select("user_id", "uid")), "user_id", "inner").join(
        broadcast_if_small(item_index), "business_id", "inner"
    )
    split = ratings.split_ratings(indexed)
    table = split.select("review_id", "user_id", "uid", "business_id", "bid", "stars", "is_train")
    return PreparedRatings(table, user_index, item_index, catalog)


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("is_train"))


def test_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(~F.col("is_train"))


def train_and_save(
    prepared: PreparedRatings,
    path: str,
    ranks: Sequence[int] = als.RANKS,
    reg_params: Sequence[float] = als.REG_PARAMS,
    max_iter: int = als.MAX_ITER,
    folds: int = als.FOLDS,
    overwrite: bool = False,
    parallelism: int | None = None,
) -> models.SavedModel:
    """Tune on the training rows, refit the best point and save it under ``path``."""
    train = train_rows(prepared.ratings).select("review_id", "uid", "bid", "stars")
    model, grid = als.tune_als(train, ranks, reg_params, max_iter, folds, parallelism=parallelism)
    spark = prepared.ratings.sparkSession
    grid_df = spark.createDataFrame([tuple(r[f.name] for f in GRID_SCHEMA.fields) for r in grid], GRID_SCHEMA)
    models.save_model(
        model,
        prepared.user_index.select("user_id", "uid"),
        prepared.item_index,
        path,
        grid=grid_df,
        overwrite=overwrite,
    )
    return models.load_model(spark, path)


def best_point(saved: models.SavedModel) -> list:
    """``best_rank`` and ``best_reg_param`` of the saved tuning table, as scalar columns."""
    best = saved.grid.where(F.col("is_best"))
    return [
        best.select("rank").scalar().alias("best_rank"),
        best.select("reg_param").scalar().alias("best_reg_param"),
    ]


def predict_heldout(saved: models.SavedModel, prepared: DataFrame) -> DataFrame:
    """``(review_id, uid, bid, stars, prediction)`` for test rows whose user and item have factors."""
    test = test_rows(prepared).select("review_id", "uid", "bid", "stars")
    return als.predict_als(saved.model, test).select("review_id", "uid", "bid", "stars", "prediction")


def evaluate_als(saved: models.SavedModel, prepared: DataFrame) -> DataFrame:
    """One row: held-out rmse, mae, rows_scored and the chosen grid point."""
    return regression_metrics(predict_heldout(saved, prepared)).select("*", *best_point(saved))


def _scoring_sides(saved: models.SavedModel, prepared: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requested users' factors, the item factors and the users' rated items."""
    targets = ratings.target_users(users)
    user_ids = saved.users.select(F.col("key").alias("user_id"), F.col("idx").alias("uid"))
    user_factors = saved.model.userFactors.select(F.col("id").alias("uid"), F.col("features").alias("uf"))
    item_ids = saved.items.select(F.col("key").alias("business_id"), F.col("idx").alias("bid"))
    item_factors = saved.model.itemFactors.select(F.col("id").alias("bid"), F.col("features").alias("itf"))
    return (
        user_ids.join(targets, "user_id", "left_semi").join(user_factors, "uid").select("user_id", "uid", "uf"),
        item_ids.join(item_factors, "bid").select("business_id", "bid", "itf"),
        prepared.join(targets, "user_id", "left_semi").select("user_id", "business_id"),
    )


def score_unseen(saved: models.SavedModel, prepared: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_id, uid, business_id, bid, prediction)`` for every unseen item with a factor.

    ``users`` names target users (``user_id``), matched exactly.  A user
    without a factor gives no rows.
    """
    return scoring.candidate_pairs(*_scoring_sides(saved, prepared, users)).select(
        "user_id", "uid", "business_id", "bid", float_dot(F.col("uf"), F.col("itf")).alias("prediction")
    )


def recommend_top(saved: models.SavedModel, prepared: DataFrame, users: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """``(user_id, business_id, prediction, rank)``: each user's ``k`` best unseen items."""
    return factor_lists.best_items(*_scoring_sides(saved, prepared, users), k).select(
        "user_id", "business_id", "prediction", F.col("rank").cast("int").alias("rank")
    )
