"""Best items by tag set: every block size gives the lists that scoring each item alone gives."""

from __future__ import annotations

import math
import random

import pytest

from dinerec.functions.vectors import entries_norm
from dinerec.operators import tag_sets


@pytest.mark.parametrize("blocks", [(8192, 2048, 1 << 23), (3, 2, 8)])
def test_best_of_parts_equals_scoring_every_item(spark, monkeypatch, blocks):
    for name, value in zip(("BLOCK_PARTS", "BLOCK_USERS", "MAX_CELLS"), blocks, strict=True):
        monkeypatch.setattr(tag_sets, name, value)
    # Made up for the test: many items share a vector, one user has seen most items, one shares no tag.
    draw = random.Random(7)
    vectors = [{"a": 1.0}, {"a": 1.0, "b": 2.0}, {"b": 0.5, "c": 1.0}, {"c": 3.0}, {"d": 1.0}]
    items = {f"i{n:03d}": vectors[n % 5] for n in range(90)}
    users = {"u1": {"a": 1.0, "b": -1.0}, "u2": {"c": -2.0}, "u3": {"z": 1.0}, "u4": {"a": 0.3, "b": 0.7, "c": 0.2}}
    seen = [("u1", item) for item in draw.sample(sorted(items), 80)] + [("u4", item) for item in draw.sample(sorted(items), 9)]

    packed = spark.createDataFrame(
        [(item, sorted(vector.items())) for item, vector in items.items()], "business_id string, entries array<struct<tag string, weight double>>"
    ).withColumn("item_norm", entries_norm("entries"))
    norm = lambda vector: math.sqrt(sum(weight * weight for weight in vector.values()))
    profiles = spark.createDataFrame(
        [(user, profile, norm(profile)) for user, profile in users.items()], "user_id string, profile map<string,double>, profile_norm double"
    )
    parts = tag_sets.assign_parts(packed, tag_sets.distinct_vectors(packed))
    history = spark.createDataFrame(seen, "user_id string, business_id string")
    found = {(row.user_id, row["rank"]): (row.business_id, round(row.prediction, 6)) for row in tag_sets.best_of_parts(profiles, parts, 12, history).collect()}

    expected = {}
    for user, profile in users.items():
        scores = []
        for item, vector in items.items():
            if (user, item) not in seen:
                dot = sum(weight * profile.get(tag, 0.0) for tag, weight in vector.items())
                scores.append((-round(3 + 2 * dot / norm(vector) / norm(profile), 6), item))
        expected |= {(user, rank): (item, -key) for rank, (key, item) in enumerate(sorted(scores)[:12], 1)}
    assert found == expected


def test_lists_are_full_when_most_places_are_closed(spark):
    # Made up for the test: only the last ten of 200 places are open, and they score lowest.
    hours = lambda n: [(600, 1500) if n >= 190 else None] + [None] * 6
    places = spark.createDataFrame(
        [(f"i{n:03d}", [("a", 1.0), ("b", n / 50)], hours(n)) for n in range(200)],
        "business_id string, entries array<struct<tag string, weight double>>, openings array<struct<opens int, closes int>>",
    )
    items = places.select("business_id", "entries", entries_norm("entries").alias("item_norm"))
    users = spark.createDataFrame(
        [("at the start", {"a": 1.0}, 1.0, 600), ("after midnight", {"a": 1.0}, 1.0, 1499), ("at the end", {"a": 1.0}, 1.0, 1500)],
        "user_id string, profile map<string,double>, profile_norm double, moment int",
    )
    parts = tag_sets.assign_parts(items, tag_sets.distinct_vectors(items))
    found = tag_sets.best_of_parts(users, parts, 3, openings=places.select("business_id", "openings")).collect()
    best = {(rank, f"i{189 + rank}") for rank in (1, 2, 3)}
    for user, expected in {"at the start": best, "after midnight": best, "at the end": set()}.items():
        assert {(row["rank"], row.business_id) for row in found if row.user_id == user} == expected


def test_all_scores_are_made_once_per_tag_set(spark):
    # Made up for the test: 30 items with three different vectors, one user who has seen two of them.
    vectors = [[("a", 1.0)], [("a", 3.0), ("b", 4.0)], [("c", 2.0)]]
    items = spark.createDataFrame(
        [(f"i{n:02d}", vectors[n % 3]) for n in range(30)], "business_id string, entries array<struct<tag string, weight double>>"
    ).withColumn("item_norm", entries_norm("entries"))
    users = spark.createDataFrame([("u1", {"a": 1.0}, 1.0), ("u2", {"b": -1.0}, 1.0)], "user_id string, profile map<string,double>, profile_norm double")
    parts = tag_sets.assign_parts(items, tag_sets.distinct_vectors(items))
    assert parts.select("part_id").distinct().count() == 3
    seen = spark.createDataFrame([("u1", "i00"), ("u1", "i04")], "user_id string, business_id string")
    found = {(row.user_id, row.business_id): row.cos for row in tag_sets.score_all(users, parts, seen).collect()}
    cosines = {"u1": (1.0, 0.6, 0.0), "u2": (0.0, -0.8, 0.0)}
    expected = {(user, f"i{n:02d}"): cosines[user][n % 3] for user in cosines for n in range(30)}
    assert found == {pair: pytest.approx(cos) for pair, cos in expected.items() if pair not in {("u1", "i00"), ("u1", "i04")}}
