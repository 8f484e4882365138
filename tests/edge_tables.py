"""A hand-built catalog and review set whose results are worked out by hand.

Eleven businesses exercise each catalog filter and tag rule; four users
exercise repeat reviews, the 2.9-star dislike, a profile whose weights sum
to zero, and the difference between the two activity counts.  The split is
given (``is_train``) rather than hashed, so every expected value can be
derived on paper from the model's definitions.  All names are made up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerec.sources.tables import ITEM_COLUMNS

# business_id, city, review_count, categories
BUSINESSES = [
    ("b01", "Montréal", 10, "Restaurants, Pizza, Italian"),
    ("b02", "Montréal", 6, "Sushi, Restaurants"),
    ("b03", "Montréal", 20, "Restaurants, Pizza"),
    ("b04", "Montréal", 8, "Restaurants, Bars, Pizza, Italian, Pizza"),
    ("b05", "Montréal", 9, "Restaurants"),
    ("b06", "Montréal", 5, "Restaurants, Pizza"),
    ("b07", "Montreal", 30, "Restaurants, Sushi"),
    ("b08", "Montréal", 12, None),
    ("b09", "Montréal", 15, "Shopping"),
    ("b10", "Montréal", 7, "Pop-Up Restaurants, Bars"),
    ("b11", "Montréal", 11, "Restaurants, Sushi, Bars"),
]

# user_id, business_id, stars, is_train
REVIEWS = [
    ("u1", "b01", 5.0, True),
    ("u1", "b01", 4.0, True),
    ("u1", "b02", 2.9, True),
    ("u1", "b03", 3.0, True),
    ("u1", "b02", 1.0, False),
    ("u1", "b03", 5.0, False),
    ("u2", "b02", 5.0, True),
    ("u2", "b04", 2.0, True),
    ("u2", "b10", 4.0, True),
    ("u2", "b03", 1.0, True),
    ("u2", "b01", 2.0, False),
    ("u3", "b01", 5.0, True),
    ("u3", "b10", 1.0, True),
    ("u3", "b02", 3.0, False),
    ("u3", "b03", 4.0, False),
    ("u3", "b04", 4.0, False),
    ("u4", "b05", 4.0, True),
    ("u4", "b11", 5.0, True),
    ("u4", "b01", 3.0, True),
    ("u4", "b02", 4.0, True),
    ("u4", "b06", 5.0, True),
    ("u4", "b03", 2.0, False),
]


def items(spark: SparkSession) -> DataFrame:
    rows = [(b, f"Place {b}", city, n, 4.0, cats) for b, city, n, cats in BUSINESSES]
    schema = "business_id STRING, name STRING, city STRING, review_count BIGINT, stars DOUBLE, categories STRING"
    return spark.createDataFrame(rows, schema).select(*ITEM_COLUMNS)


def reviews(spark: SparkSession) -> DataFrame:
    rows = [(f"r{i:02d}", u, b, s, t) for i, (u, b, s, t) in enumerate(REVIEWS)]
    schema = "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, is_train BOOLEAN"
    return spark.createDataFrame(rows, schema)
