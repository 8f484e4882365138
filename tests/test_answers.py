"""Complete answers to requests against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dinerec.operators import answers
from dinerec.plans import jobs


def plain_answers(requests, ranked, ratings):
    """Every request's list, from ranked (user, place, prediction) rows in order and (user, place) ratings."""
    counts = Counter(place for _, place in ratings)
    popular = sorted(counts, key=lambda place: (-counts[place], place))
    seen, best = defaultdict(set), defaultdict(list)
    for user, place in ratings:
        seen[user].add(place)
    for user, place, prediction in ranked:
        best[user].append((place, "content", prediction))
    found = {}
    for request, user, k in requests:
        listed = best[user][: max(k, 0)]
        out = seen[user] | {place for place, _, _ in listed}
        listed = listed + [(place, "popular", None) for place in popular if place not in out]
        found |= {(request, rank): (user, *row) for rank, row in enumerate(listed[: max(k, 0)], 1)}
    return found


def as_lists(df):
    rows = df.collect()
    found = {(r.request_id, r["rank"]): (r.user_id, r.business_id, r.source, r.prediction) for r in rows}
    assert len(found) == len(rows)
    return found


def test_lists_are_filled_with_the_next_free_places(spark):
    # Made-up users: one who has seen all places, one who has seen the most popular ones, unknown and null ones.
    ratings = [(user, place) for user, places in (("all", "abcdefg"), ("top", "aabbd"), ("low", "fg"), ("x", "aaabbc")) for place in places]
    ranked = [("top", "c", 4.5), ("top", "unrated", 4.0), ("top", "g", 3.0), ("low", "a", 5.0)]
    users = ["all", "top", "low", "unknown", " top", None, None]
    requests = [(i, user, k) for i, (user, k) in enumerate((user, k) for user in users for k in (-1, 0, 1, 2, 3, 5, 2_000_000_000))]
    positions = Counter()
    table = []
    for user, place, prediction in ranked:
        positions[user] += 1
        table.append((user, place, prediction, positions[user]))
    found = answers.answer_requests(
        spark.createDataFrame(requests, "request_id long, user_id string, k int"),
        spark.createDataFrame(table, "user_id string, business_id string, prediction double, rank int"),
        spark.createDataFrame(ratings, "user_id string, business_id string"),
    )
    assert as_lists(found) == plain_answers(requests, ranked, ratings)


def test_every_request_of_the_tables_is_answered(spark, medium_dir):
    requests = [(r.request_id, r.user_id, r.k) for r in spark.read.parquet(f"{medium_dir}/rec_requests.parquet").collect()]
    ranked = [(r.user_id, r.business_id, pytest.approx(r.prediction)) for r in jobs.rank_scores(spark, medium_dir).orderBy("user_id", "rank").collect()]
    businesses = spark.read.parquet(f"{medium_dir}/businesses.parquet")
    restaurants = businesses.where("city = 'Montréal' AND review_count > 5 AND contains(categories, 'Restaurants')")
    catalog = {r.business_id for r in restaurants.collect()}
    reviews = spark.read.parquet(f"{medium_dir}/reviews.parquet").where("user_id IS NOT NULL AND stars IS NOT NULL")
    in_catalog = reviews.where(F.col("business_id").isin(list(catalog)))
    ratings = [(r.user_id, r.business_id) for r in in_catalog.select("user_id", "business_id").collect()]
    found = as_lists(jobs.answer_all_requests(spark, medium_dir))
    assert found == plain_answers(requests, ranked, ratings)
    assert {source for _, _, source, _ in found.values()} == {"content", "popular"}
