"""Properties: brute-force agreement, partitioning invariance, round trips, approximations."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinerec.operators import approx, catalog, ranking, ratings, scoring
from dinerec.plans import content, jobs
from dinerec.sources import tables

TAGS = ["Pizza", "Sushi", "Bars", "Tacos", " Thai", "Café", ""]


def brute_force(items, reviews):
    """The content model written directly from its definitions, in plain Python."""
    catalog_ids = {b for b, city, n, cats in items if city == "Montréal" and n >= 6 and cats and "Restaurants" in cats}
    tag_sets = {}
    for b, _, _, cats in items:
        if b in catalog_ids:
            tags = {t.lstrip() for t in cats.split(",")} - {"Restaurants"}
            if tags:
                tag_sets[b] = tags
    n = len(tag_sets)
    df = defaultdict(int)
    for tags in tag_sets.values():
        for t in tags:
            df[t] += 1
    idf = {t: math.log10(n / c) for t, c in df.items()}
    rows = [(r, u, b, int(s), tr) for r, u, b, s, tr in reviews if b in tag_sets]
    counts = defaultdict(int)
    for _, u, _, _, _ in rows:
        counts[u] += 1
    rows = [x for x in rows if counts[x[1]] >= 5]
    rated = {b for _, _, b, _, _ in rows}
    vec = {b: {t: idf[t] / math.sqrt(len(tag_sets[b])) for t in tag_sets[b]} for b in rated}
    prof = defaultdict(lambda: defaultdict(float))
    for _, u, b, s, tr in rows:
        if tr:
            for t in tag_sets[b]:
                prof[u][t] += (1 if s > 2 else -1) / math.sqrt(len(tag_sets[b]))
    out = {}
    for r, u, b, s, tr in rows:
        if tr or u not in prof:
            continue
        pn = math.sqrt(sum(w * w for w in prof[u].values() if abs(w) >= 1e-9))
        inorm = math.sqrt(sum(w * w for w in vec[b].values()))
        if pn <= 1e-9 or inorm == 0:
            continue
        dot = sum(w * prof[u].get(t, 0.0) for t, w in vec[b].items())
        dot = 0.0 if abs(dot) < 1e-9 else dot
        cos = dot / (inorm * pn)
        out[r] = 3 + 2 * (0.0 if abs(cos) < 1e-9 else cos)
    return out


item_strategy = st.lists(
    st.tuples(st.sampled_from(["Montréal", "Montreal"]), st.integers(4, 9),
              st.lists(st.sampled_from(TAGS), min_size=0, max_size=4), st.booleans()),
    min_size=3, max_size=8,
)
review_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 7), st.sampled_from([1.0, 2.0, 2.9, 3.0, 4.5, 5.0]), st.booleans()),
    min_size=10, max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(item_strategy, review_strategy)
def test_scores_equal_brute_force(spark, raw_items, raw_reviews):
    items = []
    for i, (city, n, tags, restaurant) in enumerate(raw_items):
        cats = ", ".join((["Restaurants"] if restaurant else []) + tags) or None
        items.append((f"b{i}", city, n, cats))
    reviews = [(f"r{j}", f"u{u}", f"b{b % len(items)}", s, tr) for j, (u, b, s, tr) in enumerate(raw_reviews)]
    items_df = spark.createDataFrame(
        [(b, "x", c, n, 3.0, cats) for b, c, n, cats in items],
        "business_id STRING, name STRING, city STRING, review_count BIGINT, stars DOUBLE, categories STRING",
    )
    reviews_df = spark.createDataFrame(
        reviews, "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, is_train BOOLEAN"
    )
    model = content.build_content_model(items_df, reviews_df, train_flag="is_train")
    got = {r.review_id: r.prediction for r in content.score_heldout(model).collect()}
    expected = brute_force(items, reviews)
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-9)
        assert 1 - 1e-9 <= got[key] <= 5 + 1e-9


def test_results_do_not_depend_on_partitioning(spark, medium_dir):
    items = tables.read_items(spark, tables.table_path(medium_dir, tables.BUSINESSES))
    reviews = tables.read_reviews(spark, tables.table_path(medium_dir, tables.REVIEWS))
    users = tables.read_requests(spark, tables.table_path(medium_dir, tables.REQUESTS))

    def run(reviews_df):
        model = content.build_content_model(items, reviews_df)
        recs = content.ranked_recommendations(model, users, k=20).collect()
        return sorted((r.user_id, r.rank, r.business_id, round(r.prediction, 9)) for r in recs)

    assert run(reviews) == run(reviews.repartition(7, "user_id")) == run(reviews.repartition(3).sortWithinPartitions("stars"))


def test_no_seen_item_is_recommended(spark, medium_dir):
    model = content.build_content_model(
        tables.read_items(spark, tables.table_path(medium_dir, tables.BUSINESSES)),
        tables.read_reviews(spark, tables.table_path(medium_dir, tables.REVIEWS)),
    )
    recs = content.recommend_all_users(model)
    seen = model.ratings.select("user_id", "business_id")
    assert recs.join(seen, ["user_id", "business_id"], "left_semi").count() == 0
    ranks = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    assert ranks and all(r.n == r.m and r.n <= ranking.TOP_K for r in ranks)


def test_json_round_trip(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="dinerec-json-")
    items = tables.read_businesses(spark, tables.table_path(small_dir, tables.BUSINESSES))
    reviews = tables.read_review_table(spark, tables.table_path(small_dir, tables.REVIEWS))
    items.write.json(f"{folder}/business.json")
    reviews.write.json(f"{folder}/review.json")
    back_items = tables.read_items(spark, f"{folder}/business.json", fmt="json")
    back_reviews = tables.read_reviews(spark, f"{folder}/review.json", fmt="json")
    assert sorted(back_items.collect()) == sorted(items.select(*tables.ITEM_COLUMNS).collect())
    assert sorted(back_reviews.collect()) == sorted(reviews.select(*tables.RATING_COLUMNS).collect())


def test_random_split_method(spark, small_dir):
    reviews = tables.read_reviews(spark, tables.table_path(small_dir, tables.REVIEWS))
    split = ratings.split_ratings(reviews, method="random").collect()
    assert all(0 <= r.bucket < 100 and r.is_train == (r.bucket < 80) for r in split)
    with pytest.raises(ValueError):
        ratings.split_ratings(reviews, method="other")


def test_approximate_reviewers_are_close(spark, medium_dir):
    reviews = tables.read_reviews(spark, tables.table_path(medium_dir, tables.REVIEWS))
    items = tables.read_items(spark, tables.table_path(medium_dir, tables.BUSINESSES))
    in_catalog = ratings.restrict_to_catalog(reviews, catalog.select_catalog(items))
    est = {r.business_id: r.reviewers for r in approx.approx_reviewers_per_item(in_catalog).collect()}
    exact = {
        r.business_id: r.n
        for r in in_catalog.groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    errors = [(est[b] - n) / n for b, n in exact.items() if n > 0]
    assert all(abs(e) <= 0.10 for e in errors)
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05


def test_activity_quantiles_are_within_rank_tolerance(spark, medium_dir):
    quantiles = jobs.approx_user_activity_quantiles(spark, medium_dir).orderBy("q").collect()
    counts = sorted(r.n_ratings for r in jobs.ratings_per_user(spark, medium_dir).collect())
    n = len(counts)
    assert [r.q for r in quantiles] == [0.5, 0.75, 0.9, 0.99]
    for r in quantiles:
        ranks = [i for i, c in enumerate(counts, start=1) if c == r.value]
        assert ranks and any(abs(i - r.q * n) <= 0.01 * n + 1 for i in ranks)
    values = [r.value for r in quantiles]
    assert values == sorted(values)


def test_candidate_blocks_form_every_unseen_pair_once(spark, monkeypatch):
    from dinerec.operators import scoring

    users = spark.createDataFrame([(f"u{i}",) for i in range(5)], "user_id STRING")
    items = spark.createDataFrame([(f"b{i}", float(i)) for i in range(11)], "business_id STRING, w DOUBLE")
    history = spark.createDataFrame([("u1", "b3"), ("u1", "b3"), ("u4", "b9"), ("u9", "b0")], "user_id STRING, business_id STRING")
    expected = sorted((f"u{i}", f"b{j}", float(j)) for i in range(5) for j in range(11))
    assert sorted(tuple(r) for r in scoring.candidate_pairs(users, items).collect()) == expected
    monkeypatch.setattr(scoring, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(scoring, "BLOCK_USERS", 2)
    unseen = [r for r in expected if r[:2] not in {("u1", "b3"), ("u4", "b9")}]
    assert sorted(tuple(r) for r in scoring.candidate_pairs(users, items, history).collect()) == unseen


def test_pairs_are_listed_one_block_after_the_other(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_ITEMS", 8)
    users = spark.createDataFrame([(f"u{n}",) for n in range(30)], "user_id string")
    items = spark.createDataFrame([(f"b{n}",) for n in range(80)], "business_id string")
    block = F.pmod(F.xxhash64("business_id"), F.lit(10))
    pairs = scoring.candidate_pairs(users, items).select(F.spark_partition_id().alias("task"), block.alias("block"))
    listed = [tuple(row) for row in pairs.collect()]
    assert len(listed) == 30 * 80
    assert sum(a != b for a, b in zip(listed, listed[1:])) == len(set(listed)) - 1
