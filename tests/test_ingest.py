"""Validated ingest: quarantine reasons, deduplication and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

from dinerec.sources import ingest, tables


def test_review_validation_and_dedup(spark):
    # Made-up review rows: a valid one delivered twice, and one row per problem.
    when = dt.datetime(2020, 1, 1, 12, 0)
    rows = [
        ("r1", "u1", "b1", 4.0, 0, 0, 0, "fine", when),
        ("r1", "u1", "b1", 4.0, 0, 0, 0, "fine", when),
        ("r2", None, "b1", 3.0, 0, 0, 0, None, when),
        ("r3", "u2", None, 3.0, 0, 0, 0, "", None),
        ("r4", "u2", "b1", None, 0, 0, 0, "x", when),
        ("r5", "u2", "b1", 0.5, 1, 0, 0, "x", when),
        ("r6", "u2", "b1", 10.0, 0, 2, 0, "x", when),
        ("r7", "u3", "b2", 1.0, 0, 0, 3, "  spaced  ", when),
        ("r8", "u3", "b2", 5.0, 0, 0, 0, "x", when),
    ]
    raw = spark.createDataFrame(rows, tables.REVIEW_SCHEMA)
    result = ingest.validate_reviews(raw)
    clean = sorted(tuple(r) for r in result.clean.collect())
    assert [r[0] for r in clean] == ["r1", "r7", "r8"]
    assert clean[1][7] == "  spaced  "
    reasons = {r.review_id: r.reason for r in result.quarantine.collect()}
    assert reasons == {
        "r2": "missing user_id",
        "r3": "missing business_id",
        "r4": "missing stars",
        "r5": "stars out of range",
        "r6": "stars out of range",
    }
    out = tempfile.mkdtemp(prefix="dinerec-ingest-")
    ingest.write_result(result, f"{out}/first")
    ingest.write_result(ingest.validate_reviews(raw), f"{out}/second")
    first = sorted(tuple(r) for r in spark.read.parquet(f"{out}/first/clean").collect())
    second = sorted(tuple(r) for r in spark.read.parquet(f"{out}/second/clean").collect())
    assert first == second == clean


def test_business_validation_quarantines_broken_keys(spark):
    # Made-up business rows: one id repeated, one missing, values kept raw.
    schema = "business_id STRING, name STRING, city STRING, review_count BIGINT, stars DOUBLE, categories STRING"
    rows = [
        ("b1", " Café ", " Montréal", 7, 4.0, "Restaurants,  Bars"),
        ("b2", "A", "Montréal", 9, 3.0, None),
        ("b2", "B", "Montréal", 9, 3.0, "Restaurants"),
        (None, "C", "Montréal", 9, 3.0, "Restaurants"),
    ]
    raw = spark.createDataFrame(rows, schema)
    result = ingest.validate_businesses(raw)
    assert [tuple(r) for r in result.clean.collect()] == [rows[0]]
    reasons = sorted((r.business_id or "", r.reason) for r in result.quarantine.collect())
    assert reasons == [("", "missing business_id"), ("b2", "repeated business_id"), ("b2", "repeated business_id")]
