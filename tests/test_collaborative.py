"""ALS preparation, tuning, saving and scoring: invariants rather than exact factors."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from dinerec.plans import collaborative
from dinerec.sources import models, tables


@pytest.fixture(scope="module")
def prepared(spark, medium_dir):
    items = tables.read_items(spark, tables.table_path(medium_dir, tables.BUSINESSES))
    reviews = tables.read_reviews(spark, tables.table_path(medium_dir, tables.REVIEWS))
    return collaborative.prepare_ratings(items, reviews)


@pytest.fixture(scope="module")
def saved(prepared):
    path = tempfile.mkdtemp(prefix="dinerec-als-test-") + "/model"
    return collaborative.train_and_save(prepared, path, ranks=[2, 3], reg_params=[0.1], max_iter=4, folds=2), path


def test_user_index_matches_string_indexer(spark, prepared, medium_dir):
    # StringIndexer orders by frequency, then label: the same order as uid.
    items = tables.read_items(spark, tables.table_path(medium_dir, tables.BUSINESSES))
    reviews = tables.read_reviews(spark, tables.table_path(medium_dir, tables.REVIEWS))
    from dinerec.operators import catalog, ratings

    rows = ratings.cast_ratings(
        ratings.restrict_to_catalog(ratings.usable_ratings(reviews), catalog.select_catalog(items))
    )
    labels = StringIndexer(inputCol="user_id", outputCol="i").fit(rows).labels
    ours = [r.user_id for r in prepared.user_index.orderBy("uid").collect()]
    assert ours == list(labels)
    item_labels = StringIndexer(inputCol="business_id", outputCol="i", stringOrderType="alphabetAsc").fit(
        catalog.select_catalog(items)
    ).labels
    assert [r.business_id for r in prepared.item_index.orderBy("bid").collect()] == list(item_labels)


def test_split_is_disjoint_complete_and_hash_based(prepared):
    rows = prepared.ratings.select("review_id", "is_train").collect()
    sides = {}
    for r in rows:
        sides.setdefault(r.review_id, set()).add(r.is_train)
    # Repeated deliveries share a review_id and therefore a side.
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for r in rows if r.is_train) / len(rows)
    assert 0.7 < share < 0.9


def test_activity_filter(prepared):
    counts = prepared.ratings.groupBy("user_id").count().collect()
    assert min(r["count"] for r in counts) >= 5


def test_tuning_table_and_best_point(saved):
    model, _ = saved
    grid = model.grid.collect()
    assert len(grid) == 2
    best = [r for r in grid if r.is_best]
    assert len(best) == 1
    assert best[0].mean_rmse == min(r.mean_rmse for r in grid)
    assert model.model.rank == best[0].rank


def test_predictions_are_factor_dot_products(saved, prepared):
    model, _ = saved
    predictions = collaborative.predict_heldout(model, prepared.ratings).collect()
    assert predictions
    users = {r.id: np.array(r.features, dtype=np.float32) for r in model.model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float32) for r in model.model.itemFactors.collect()}
    for r in predictions:
        assert r.prediction == pytest.approx(float(users[r.uid] @ items[r.bid]), rel=1e-4, abs=1e-4)
    # Exactly the test rows whose user and item both occur in training survive.
    train = prepared.ratings.where("is_train")
    train_users = {r.uid for r in train.select("uid").distinct().collect()}
    train_items = {r.bid for r in train.select("bid").distinct().collect()}
    expected = [
        r for r in prepared.ratings.where("not is_train").collect() if r.uid in train_users and r.bid in train_items
    ]
    assert len(predictions) == len(expected)


def test_save_refuses_to_overwrite_and_reload_is_identical(spark, saved):
    model, path = saved
    with pytest.raises(FileExistsError):
        models.save_model(model.model, model.users.select(F.col("key").alias("user_id"), F.col("idx").alias("uid")),
                          model.items.select(F.col("key").alias("business_id"), F.col("idx").alias("bid")), path)
    first = sorted(tuple(r) for r in models.factor_rows(models.load_model(spark, path)).collect())
    second = sorted(tuple(r) for r in models.factor_rows(models.load_model(spark, path)).collect())
    assert first == second
    assert {r[0] for r in first} == {"user", "item"}


def test_unseen_scores_exclude_rated_items(spark, saved, prepared):
    model, _ = saved
    users = prepared.ratings.select("user_id").distinct().limit(5)
    scored = collaborative.score_unseen(model, prepared.ratings, users)
    pairs = {(r.user_id, r.business_id) for r in scored.collect()}
    seen = {(r.user_id, r.business_id) for r in prepared.ratings.select("user_id", "business_id").collect()}
    assert pairs and not (pairs & seen)
    n_items = model.model.itemFactors.count()
    per_user = scored.groupBy("user_id").count().collect()
    for r in per_user:
        rated = {b for u, b in seen if u == r.user_id}
        assert r["count"] == n_items - len(rated & {x.key for x in model.items.collect()
                                                   if x.idx in {f.id for f in model.model.itemFactors.collect()}})
    top = collaborative.recommend_top(model, prepared.ratings, users, k=3).collect()
    assert all(1 <= r.rank <= 3 for r in top)
