"""Neighbours, double listings, opening hours, phrases and trends against plain Python."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dinerec.operators import phrases, places
from dinerec.plans import jobs
from dinerec.streaming import jobs as stream_jobs


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def catalog(spark, folder):
    return [b for b in rows(spark, folder, "businesses")
            if b.city == "Montréal" and (b.review_count or 0) > 5 and "Restaurants" in (b.categories or "")]


def kilometres(a, b) -> float:
    lat_a, lat_b, turn = math.radians(a.latitude), math.radians(b.latitude), math.radians(b.longitude - a.longitude)
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(turn / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def located(places_):
    valid = lambda x, most: x is not None and -most <= x <= most
    return [p for p in places_ if valid(p.latitude, 90) and valid(p.longitude, 180)]


def plain_nearest(places_, k=20):
    found = {}
    for a in places_:
        near = sorted((round(kilometres(a, b), 6), b.business_id) for b in places_ if b.business_id != a.business_id)[:k]
        found |= {(a.business_id, rank): (id_, pytest.approx(km, abs=2e-6)) for rank, (km, id_) in enumerate(near, 1)}
    return found


def test_nearest_restaurants(spark, medium_dir):
    found = {(r.business_id, r.rank): (r.neighbour_id, r.distance_km) for r in jobs.nearest_restaurants(spark, medium_dir).collect()}
    assert found == plain_nearest(located(catalog(spark, medium_dir))) and len(found) > 1000


def test_nearest_places_everywhere_on_earth(spark):
    # Made up: places at the poles, on both sides of the date line, on one spot, and without a position.
    spots = [(90.0, 0.0), (89.9, 180.0), (89.9, 10.0), (0.0, 179.999), (0.0, -179.999), (0.01, 180.0), (-90.0, 5.0), *[(45.5, -73.6)] * 4,
             (45.5001, -73.6), (45.6, -73.5), (None, 1.0), (91.0, 1.0), (1.0, float("nan"))]
    table = spark.createDataFrame([(f"p{i:02}", *spot) for i, spot in enumerate(spots)], "business_id string, latitude double, longitude double")
    found = {(r.business_id, r.rank): (r.neighbour_id, r.distance_km) for r in places.nearest_places(table, k=3).collect()}
    assert found == plain_nearest(located(table.collect()[:-1]), k=3)
    assert places.nearest_places(table.limit(0)).isEmpty()
    assert places.nearest_places(table.limit(3), k=5).count() == 6


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_duplicate_businesses(spark, medium_dir):
    # Made up: beside the sample's listings, each tenth one again with another spelling close by.
    table = spark.read.parquet(f"{medium_dir}/businesses.parquet").select("business_id", "name", "latitude", "longitude")
    again = table.where(F.crc32("business_id") % 10 == 0).select(
        F.concat(F.lit("+"), "business_id"), F.concat(F.lit(" "), F.upper("name"), F.lit("  É")), F.col("latitude") + 0.002, "longitude"
    )
    found = {(r.business_id, r.duplicate_id): (r.edits, r.distance_m) for r in places.same_listings(table.union(again)).collect()}
    expected = {}
    listed = [(re.sub(r"\s+", " ", (p.name or "").lower()).strip(), p) for p in located(table.union(again).collect())]
    for name, a in listed:
        for other, b in listed:
            if a.business_id < b.business_id and name and other and abs(a.latitude - b.latitude) < 0.01 and kilometres(a, b) <= 0.5:
                changes = edits(name, other)
                if 5 * changes <= max(len(name), len(other)):
                    expected[a.business_id, b.business_id] = (changes, pytest.approx(1000 * kilometres(a, b), abs=1e-3))
    assert found == expected and len(found) > 20


def plain_closing(hours, is_open, at):
    """The end of the latest opening that covers ``at``, or None."""
    ends = []
    if is_open == 1 and hours is not None:
        for back in (0, 1):
            midnight = datetime(at.year, at.month, at.day) - timedelta(days=back)
            text = re.fullmatch(r"(\d\d?):(\d\d?)-(\d\d?):(\d\d?)", hours[midnight.weekday()] or "")
            if text:
                a, b, c, d = map(int, text.groups())
                if max(a, c) < 24 and max(b, d) < 60:
                    start, end = midnight + timedelta(hours=a, minutes=b), midnight + timedelta(hours=c, minutes=d)
                    end += timedelta(days=end <= start)
                    if start <= at < end:
                        ends.append(end)
    return max(ends, default=None)


def test_recommendations_are_the_best_open_ones(spark, medium_dir):
    found = defaultdict(list)
    for r in jobs.recommend_open_now(spark, medium_dir).collect():
        found[r.request_id].append((r.rank, r.business_id, round(r.prediction, 6), r.closes_at))
    ranked = defaultdict(list)
    for r in jobs.rank_scores(spark, medium_dir).collect():
        ranked[r.user_id].append((r.rank, r.business_id, round(r.prediction, 6)))
    listed = {b.business_id: b for b in rows(spark, medium_dir, "businesses")}
    expected = {}
    for q in rows(spark, medium_dir, "rec_requests"):
        open_ = [(id_, score, plain_closing(listed[id_].hours, listed[id_].is_open, q.requested_at)) for _, id_, score in sorted(ranked[q.user_id])]
        best = [row for row in open_ if row[2]][: q.k]
        if best:
            expected[q.request_id] = [(rank, *row) for rank, row in enumerate(best, 1)]
    assert {request: sorted(rows_) for request, rows_ in found.items()} == expected and expected


def plain_phrases(text: str) -> set[str]:
    kept = lambda c: unicodedata.category(c)[0] in "LMN"
    stretches = re.split("\0+", "".join(c if kept(c) or c.isspace() else "\0" for c in text.lower()))
    return {" ".join(pair) for s in stretches for words in [s.split()] for pair in zip(words, words[1:])}


def test_typical_phrases(spark, medium_dir):
    ids = {b.business_id for b in catalog(spark, medium_dir)}
    reviews = {r.review_id: r for r in rows(spark, medium_dir, "reviews") if r.business_id in ids and r.text is not None}
    places_, everywhere, both = Counter(), Counter(), Counter()
    for r in reviews.values():
        places_[r.business_id] += 1
        for phrase in plain_phrases(r.text):
            everywhere[phrase] += 1
            both[r.business_id, phrase] += 1
    n, scored = len(reviews), defaultdict(list)
    for (place, phrase), o in both.items():
        a, b = places_[place], everywhere[phrase]
        if o >= 5 and o * n > a * b:
            cells = [(o, a * b), (a - o, a * (n - b)), (b - o, (n - a) * b), (n - a - b + o, (n - a) * (n - b))]
            scored[place].append((-round(2 * sum(x * math.log(x * n / e) for x, e in cells if x), 6), phrase, o))
    expected = {(p, i): (phrase, o, pytest.approx(-s, abs=1e-5)) for p, s_ in scored.items() for i, (s, phrase, o) in enumerate(sorted(s_)[:10], 1)}
    found = {(r.business_id, r.rank): (r.phrase, r.n_reviews, r.score) for r in jobs.typical_phrases(spark, medium_dir).collect()}
    assert found == expected and len(found) > 10


def test_phrases_of_odd_texts(spark):
    # Made up: accents, marks, numbers, punctuation and unusual white space.
    texts = ["Crème brûlée, crème  BRÛLÉE!", "a-b c d e", "été 2024 été", "", "one", "  x y  ", "🍕 pizza 🍕 pie", "a b a b a"]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", phrases.phrases_of(F.col("text")).alias("found"))
    assert {r.text: set(r.found) for r in table.collect()} == {t: plain_phrases(t) for t in texts}


def test_trending_restaurants(spark, medium_dir):
    ids = {b.business_id for b in catalog(spark, medium_dir)}
    dates = {r.review_id: (r.business_id, r.date) for r in rows(spark, medium_dir, "reviews") if r.business_id in ids and r.date}
    now = max(date for _, date in dates.values())
    scores, counts = defaultdict(float), Counter()
    for place, date in dates.values():
        scores[place] += 0.5 ** ((now - date) / timedelta(days=30))
        counts[place] += 1
    found = {r.business_id: (r.n_reviews, r.score) for r in stream_jobs.stream_trending_restaurants(spark, medium_dir).collect()}
    assert found == {place: (counts[place], pytest.approx(score, rel=1e-9)) for place, score in scores.items()}
