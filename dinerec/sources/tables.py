"""Declared schemas and readers for the three input tables.

Nothing is inferred or sampled: each reader applies a fixed ``StructType`` so
the scan prunes to the requested columns and a malformed file cannot change
the types seen downstream.  Parquet is the default format; the same schemas
read line-delimited JSON dumps (``fmt="json"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ATTRIBUTE_FIELDS = (
    "RestaurantsPriceRange2",
    "WiFi",
    "OutdoorSeating",
    "Alcohol",
    "RestaurantsTakeOut",
    "GoodForKids",
    "NoiseLevel",
)
_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField(
            "attributes",
            T.StructType([T.StructField(f, T.StringType()) for f in _ATTRIBUTE_FIELDS]),
        ),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", T.StructType([T.StructField(d, T.StringType()) for d in _DAYS])),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("k", T.IntegerType()),
    ]
)

# The business columns the jobs use; everything else is dropped at the scan.
ITEM_COLUMNS = ("business_id", "name", "city", "review_count", "stars", "categories")
# The review columns the jobs use; review_id is kept as the split key.
RATING_COLUMNS = ("review_id", "user_id", "business_id", "stars")

BUSINESSES = "businesses"
REVIEWS = "reviews"
REQUESTS = "rec_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` in format ``fmt`` with the declared ``schema``."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_businesses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All business columns, including the attribute and hours structs."""
    return read_table(spark, path, BUSINESS_SCHEMA, fmt)


def read_items(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The six business columns the jobs use, exactly as stored."""
    return read_businesses(spark, path, fmt).select(*ITEM_COLUMNS)


def read_review_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All nine review columns."""
    return read_table(spark, path, REVIEW_SCHEMA, fmt)


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """review_id, user_id, business_id and the stored DOUBLE stars, every row kept."""
    return read_review_table(spark, path, fmt).select(*RATING_COLUMNS)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Recommendation requests: request_id, user_id, requested_at, k."""
    return read_table(spark, path, REQUEST_SCHEMA, fmt)
