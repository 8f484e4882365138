"""Catalog selection: which businesses the recommenders work on.

The catalog is the businesses of one city, with more than a minimum number of
stored reviews, whose categories mention restaurants.  Every comparison is
exact: the city must match code point for code point and the category test
is a case-sensitive substring test on the whole text, so the filters never
guess at spelling variants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The default catalog: restaurants in Montréal (precomposed é) with 6+ stored reviews.
CITY = "Montréal"
MIN_REVIEWS = 6
CATEGORY_TEXT = "Restaurants"

# Columns a business keeps once filtering is done.
DETAIL_COLUMNS = ("business_id", "name", "review_count", "categories")


def filter_city(items: DataFrame, city: str = CITY) -> DataFrame:
    """Businesses whose ``city`` equals ``city`` exactly; NULL city is dropped."""
    return items.where(F.col("city") == F.lit(city))


def filter_popular(items: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Businesses with a stored ``review_count`` of at least ``min_reviews``."""
    return items.where(F.col("review_count") >= F.lit(min_reviews))


def filter_category(items: DataFrame, text: str = CATEGORY_TEXT) -> DataFrame:
    """Businesses whose ``categories`` contains ``text`` as a case-sensitive substring."""
    return items.where(F.col("categories").contains(text))


def drop_null_categories(items: DataFrame) -> DataFrame:
    """Businesses whose ``categories`` is not NULL (empty text is kept)."""
    return items.where(F.col("categories").isNotNull())


def select_catalog(
    items: DataFrame,
    city: str = CITY,
    min_reviews: int = MIN_REVIEWS,
    category_text: str = CATEGORY_TEXT,
) -> DataFrame:
    """The catalog every job starts from: city, popularity and category filters.

    The three predicates are plain column comparisons, so they reach the
    Parquet scan as pushed filters.
    """
    return filter_category(filter_popular(filter_city(items, city), min_reviews), category_text)


def project_columns(
    df: DataFrame,
    keep: Sequence[str] = DETAIL_COLUMNS,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep the columns ``keep`` in that order, renaming any listed in ``rename``."""
    rename = dict(rename or {})
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in keep])


# DuckDB statement of the catalog over the raw ``businesses`` table.
CATALOG_SQL = """
SELECT business_id, name, city, review_count, stars, categories
FROM businesses
WHERE city = 'Montréal' AND review_count > 5 AND contains(categories, 'Restaurants')
"""

FILTER_CITY_SQL = """
SELECT business_id, name, city, review_count, stars, categories
FROM businesses WHERE city = 'Montréal'
"""

FILTER_POPULAR_SQL = """
SELECT business_id, name, city, review_count, stars, categories
FROM businesses WHERE review_count > 5
"""

FILTER_CATEGORY_SQL = """
SELECT business_id, name, city, review_count, stars, categories
FROM businesses WHERE contains(categories, 'Restaurants')
"""

DROP_NULL_CATEGORIES_SQL = """
SELECT business_id, name, city, review_count, stars, categories
FROM businesses WHERE categories IS NOT NULL
"""

PROJECT_COLUMNS_SQL = """
SELECT business_id, name, review_count, categories FROM businesses
"""

READ_ITEMS_SQL = """
SELECT business_id, name, city, review_count, stars, categories FROM businesses
"""
