"""Runnable streaming jobs: each takes a session and the folder holding the tables.

Each job streams the whole table available now through its pipeline, with
its checkpoint and output in a new folder under the session's shared folder,
and returns the resulting table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerec.operators import catalog as cat
from dinerec.plans import content
from dinerec.session import new_work_dir
from dinerec.sources import tables
from dinerec.streaming import pipelines


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_items(spark, tables.table_path(tables_dir, tables.BUSINESSES))


def _model(spark: SparkSession, tables_dir: str, materialize_tables: bool = False) -> content.ContentModel:
    reviews = tables.read_reviews(spark, tables.table_path(tables_dir, tables.REVIEWS))
    return content.build_content_model(_items(spark, tables_dir), reviews, materialize_tables=materialize_tables)


def stream_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the review feed into the clean review table; returns the table once all input is in."""
    work = new_work_dir(spark, "stream_ingest_reviews")
    source = tables.table_path(tables_dir, tables.REVIEWS)
    pipelines.ingest_reviews_stream(spark, source, f"{work}/out", f"{work}/checkpoints")
    return spark.read.schema(tables.REVIEW_SCHEMA).parquet(f"{work}/out/clean")


def stream_ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-user counts of in-catalog ratings; returns the counts after all input."""
    work = new_work_dir(spark, "stream_ratings_per_user")
    catalog = cat.select_catalog(_items(spark, tables_dir))
    source = tables.table_path(tables_dir, tables.REVIEWS)
    pipelines.ratings_per_user_stream(spark, source, catalog, f"{work}/out", f"{work}/checkpoint")
    return pipelines.read_ratings_per_user(spark, f"{work}/out")


def stream_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed profiles maintained as reviews arrive; returns active users' profiles after all input."""
    work = new_work_dir(spark, "stream_user_profiles")
    model = _model(spark, tables_dir)
    source = tables.table_path(tables_dir, tables.REVIEWS)
    pipelines.user_profiles_stream(spark, source, model.tf, f"{work}/out", f"{work}/checkpoint")
    return pipelines.read_user_profiles(spark, f"{work}/out")


def stream_recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each request with its user's top k unseen restaurants; returns all answers."""
    work = new_work_dir(spark, "stream_recommend_requests")
    model = _model(spark, tables_dir, materialize_tables=True)
    source = tables.table_path(tables_dir, tables.REQUESTS)
    pipelines.recommend_requests_stream(spark, source, model, f"{work}/out", f"{work}/checkpoint")
    model.release()
    return pipelines.read_answers(spark, f"{work}/out")


def stream_trending_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much attention each restaurant draws lately; returns the scores after all input."""
    work = new_work_dir(spark, "stream_trending_restaurants")
    catalog = cat.select_catalog(_items(spark, tables_dir))
    source = tables.table_path(tables_dir, tables.REVIEWS)
    pipelines.trending_stream(spark, source, catalog, f"{work}/out", f"{work}/checkpoint")
    return pipelines.read_trending(spark, f"{work}/out")
