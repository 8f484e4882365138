"""Column expressions: tag parsing, truncation, polarity and the hash split."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinerec.functions import hash_bucket, polarity, tag_set, tag_tokens, truncate_stars


def tags_of(spark, text):
    df = spark.createDataFrame([(text,)], "c STRING")
    return df.select(tag_set(F.col("c")).alias("t")).collect()[0].t


def test_leading_white_space_only_is_stripped(spark):
    assert sorted(tags_of(spark, "A,B")) == ["A", "B"]
    assert sorted(tags_of(spark, "A, B")) == ["A", "B"]
    assert sorted(tags_of(spark, "A,\tB")) == ["A", "B"]
    assert sorted(tags_of(spark, "A, B")) == ["A", "B"]
    assert sorted(tags_of(spark, "A, B ")) == ["A", "B "]


def test_case_empty_tokens_and_stop_tag(spark):
    assert sorted(tags_of(spark, "Restaurants, , Bars, bars")) == ["", "Bars", "bars"]
    assert tags_of(spark, "Restaurants") == []
    assert tags_of(spark, "Restaurants, Restaurants") == []
    assert tags_of(spark, "Restaurants, ") == [""]
    assert tags_of(spark, "Restaurants ,Pizza") == ["Restaurants ", "Pizza"]
    assert sorted(tags_of(spark, "Crêperies, Fish & Chips, Himalayan/Nepalese, Canadian (New)")) == sorted(
        ["Crêperies", "Fish & Chips", "Himalayan/Nepalese", "Canadian (New)"]
    )


def test_tokens_keep_repeats(spark):
    df = spark.createDataFrame([("Pizza, Bars, Pizza",)], "c STRING")
    assert df.select(tag_tokens(F.col("c")).alias("t")).collect()[0].t == ["Pizza", "Bars", "Pizza"]


def test_truncation_and_polarity(spark):
    df = spark.createDataFrame([(2.9,), (5.0,), (0.5,), (-1.0,), (10.0,), (3.0,), (None,)], "s DOUBLE")
    out = df.select(truncate_stars(F.col("s")).alias("i")).select("i", polarity(F.col("i")).alias("p")).collect()
    assert [r.i for r in out] == [2, 5, 0, -1, 10, 3, None]
    assert [r.p for r in out[:6]] == [-1, 1, -1, -1, 1, 1]


def python_bucket(key: str, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=30), min_size=1, max_size=20))
def test_hash_bucket_matches_definition(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    got = [r.b for r in df.select(hash_bucket(F.col("k")).alias("b")).collect()]
    assert got == [python_bucket(k) for k in keys]
