"""The content model on the hand-built tables, against values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dinerec.operators import ranking
from dinerec.plans import content
from tests import edge_tables


@pytest.fixture(scope="module")
def model(spark):
    return content.build_content_model(
        edge_tables.items(spark), edge_tables.reviews(spark), train_flag="is_train"
    )


def test_catalog_and_tags(model):
    assert sorted(r.business_id for r in model.catalog.collect()) == ["b01", "b02", "b03", "b04", "b05", "b10", "b11"]
    tags = {(r.business_id, r.tag) for r in model.tags.collect()}
    # b04 repeats Pizza: one tag in the set; b05 has only the stop tag.
    assert {t for b, t in tags if b == "b04"} == {"Bars", "Pizza", "Italian"}
    assert not any(b == "b05" for b, _ in tags)
    assert {t for b, t in tags if b == "b10"} == {"Pop-Up Restaurants", "Bars"}


def test_idf(model):
    idf = {r.tag: (r.df, r.idf) for r in model.idf.collect()}
    expected = {"Bars": (3, 0.301030), "Italian": (2, 0.477121), "Pizza": (3, 0.301030),
                "Pop-Up Restaurants": (1, 0.778151), "Sushi": (2, 0.477121)}
    assert set(idf) == set(expected)
    for tag, (df, value) in expected.items():
        assert idf[tag][0] == df
        assert idf[tag][1] == pytest.approx(value, abs=1e-6)


def test_item_vectors(model):
    vectors = {(r.business_id, r.tag): r.weight for r in model.vectors.collect()}
    # b11 counts in N but loses its only ratings to the activity filter.
    assert {b for b, _ in vectors} == {"b01", "b02", "b03", "b04", "b10"}
    expected = {("b01", "Italian"): 0.337376, ("b01", "Pizza"): 0.212860, ("b02", "Sushi"): 0.477121,
                ("b03", "Pizza"): 0.301030, ("b04", "Bars"): 0.173800, ("b04", "Italian"): 0.275466,
                ("b04", "Pizza"): 0.173800, ("b10", "Bars"): 0.212860, ("b10", "Pop-Up Restaurants"): 0.550236}
    assert set(vectors) == set(expected)
    for key, value in expected.items():
        assert vectors[key] == pytest.approx(value, abs=1e-6)


def test_profiles(model):
    profiles = {(r.user_id, r.tag): r.weight for r in model.profiles.collect()}
    expected = {
        "u1": {"Italian": 1.414214, "Pizza": 2.414214, "Sushi": -1.0},
        "u2": {"Bars": 0.129757, "Italian": -0.577350, "Pizza": -1.577350, "Pop-Up Restaurants": 0.707107, "Sushi": 1.0},
        "u3": {"Bars": -0.707107, "Italian": 0.707107, "Pizza": 0.707107, "Pop-Up Restaurants": -0.707107},
    }
    assert {u for u, _ in profiles} == set(expected)
    for user, weights in expected.items():
        for tag, value in weights.items():
            assert profiles[(user, tag)] == pytest.approx(value, abs=1e-6)


def test_heldout_predictions_and_metrics(model):
    scored = {(r.user_id, r.business_id): r.prediction for r in content.score_heldout(model).collect()}
    expected = {("u1", "b02"): 2.326886, ("u1", "b03"): 4.625040, ("u2", "b01"): 1.722932,
                ("u3", "b02"): 3.0, ("u3", "b03"): 4.0, ("u3", "b04"): 3.746155}
    assert set(scored) == set(expected)
    for key, value in expected.items():
        assert scored[key] == pytest.approx(value, abs=1e-6)
    # A pair sharing no tag scores exactly 3.
    assert scored[("u3", "b02")] == 3.0
    row = content.evaluate_content(model).collect()[0]
    assert row.rows_scored == 6
    assert row.rmse == pytest.approx(0.583442, abs=1e-6)
    assert row.mae == pytest.approx(0.372126, abs=1e-6)


def test_signed_sum_rule_drops_balanced_profile(spark):
    model = content.build_content_model(
        edge_tables.items(spark), edge_tables.reviews(spark), train_flag="is_train", profile_rule="signed_sum"
    )
    assert {r.user_id for r in model.users.collect()} == {"u1", "u2"}
    row = content.evaluate_content(model).collect()[0]
    assert row.rows_scored == 3
    assert row.rmse == pytest.approx(0.811991, abs=1e-6)
    assert row.mae == pytest.approx(0.659638, abs=1e-6)


def test_recommendations_for_top_user(model, spark):
    users = spark.createDataFrame([("u1",)], "user_id STRING")
    recs = content.recommend_content(model, users).orderBy("rank").collect()
    assert [(r.business_id, r.rank) for r in recs] == [("b04", 1), ("b10", 2)]
    assert recs[0].prediction == pytest.approx(4.475308, abs=1e-6)
    assert recs[1].prediction == 3.0
    assert recs[0].uid == 0
    counts = {r.tag: r.n for r in ranking.recommended_tag_counts(content.recommend_content(model, users)).collect()}
    assert counts == {"Bars": 2, "Pizza": 2, "Italian": 1, "Pop-Up Restaurants": 1}


def test_top_user_index(model):
    index = model.user_index().orderBy("uid").collect()
    assert index[0].user_id == "u1"
    assert [r.uid for r in index] == list(range(len(index)))


def test_unknown_and_misspelled_users_get_nothing(model, spark):
    # Made-up ids: one unknown, one differing from u1 by a trailing space, one NULL.
    users = spark.createDataFrame([("nobody",), ("u1 ",), (None,)], "user_id STRING")
    assert content.recommend_content(model, users).count() == 0


def test_zero_norm_item_scores_null_and_is_dropped(spark):
    # Every tagged item carries "Pizza" only, so its IDF and the item norm are 0.
    items = spark.createDataFrame(
        [("z1", "n", "Montréal", 9, 3.0, "Restaurants, Pizza"), ("z2", "n", "Montréal", 9, 3.0, "Pizza, Restaurants")],
        "business_id STRING, name STRING, city STRING, review_count BIGINT, stars DOUBLE, categories STRING",
    )
    rows = [(f"x{i}", "ua", "z1" if i % 2 else "z2", 4.0, i < 4) for i in range(6)]
    reviews = spark.createDataFrame(rows, "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, is_train BOOLEAN")
    model = content.build_content_model(items, reviews, train_flag="is_train")
    norms = {r.business_id: r.item_norm for r in model.items.collect()}
    assert norms == {"z1": 0.0, "z2": 0.0}
    pairs = content.heldout_pairs(model).collect()
    assert pairs and all(r.cos is None for r in pairs)
    assert content.score_heldout(model).count() == 0
    row = content.evaluate_content(model).collect()[0]
    assert row.rows_scored == 0 and row.rmse is None and row.mae is None


def test_tf_vectors_have_unit_length(model):
    sums = model.tf.groupBy("business_id").agg(F.sum(F.col("tf") * F.col("tf")).alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-12) for r in sums)


def test_empty_catalog_gives_empty_results(spark):
    # No business is in Montréal, so the catalog is empty.
    items = spark.createDataFrame(
        [("e1", "n", "Toronto", 9, 3.0, "Restaurants, Pizza")],
        "business_id STRING, name STRING, city STRING, review_count BIGINT, stars DOUBLE, categories STRING",
    )
    reviews = spark.createDataFrame(
        [(f"e{i}", "ue", "e1", 4.0, i < 4) for i in range(6)],
        "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, is_train BOOLEAN",
    )
    model = content.build_content_model(items, reviews, train_flag="is_train", materialize_tables=True)
    assert model.idf.count() == 0
    assert model.item_index().count() == 0
    row = content.evaluate_content(model).collect()[0]
    assert (row.rmse, row.mae, row.rows_scored) == (None, None, 0)
    users = spark.createDataFrame([("ue",)], "user_id STRING")
    assert content.recommend_content(model, users).count() == 0
    from dinerec.operators import features

    assert features.corpus_size(model.tag_sets).collect()[0].n_items == 0


def test_catalog_without_the_exact_stop_tag(spark):
    # Items pass the category filter by substring only; nothing is removed as a stop tag.
    items = spark.createDataFrame(
        [("s1", "n", "Montréal", 9, 3.0, "Pop-Up Restaurants, Tacos."),
         ("s2", "n", "Montréal", 9, 3.0, "Restaurants , Tacos.")],
        "business_id STRING, name STRING, city STRING, review_count BIGINT, stars DOUBLE, categories STRING",
    )
    reviews = spark.createDataFrame(
        [("t1", "us", "s1", 4.0, True)], "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, is_train BOOLEAN"
    )
    model = content.build_content_model(items, reviews, train_flag="is_train")
    tags = sorted((r.business_id, r.tag) for r in model.tags.collect())
    assert tags == [("s1", "Pop-Up Restaurants"), ("s1", "Tacos."), ("s2", "Restaurants "), ("s2", "Tacos.")]
