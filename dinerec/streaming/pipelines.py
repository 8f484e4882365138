"""Structured Streaming versions of ingest, activity counts, profiles and serving.

All of them read a growing source in arrival order and keep their progress in a
checkpoint folder, so a stopped query resumes where it left off without
losing or repeating input:

* ``ingest_reviews_stream``: the validity rule of the batch ingest, a
  streaming ``dropDuplicates`` on review_id (state holds every id written, so
  a repeated delivery is skipped however late it comes) and exactly-once file
  sinks for clean and quarantined rows;
* ``ratings_per_user_stream``: a running count per user of in-catalog
  ratings, from a stream-static join with the catalog;
* ``user_profiles_stream``: running per-user activity counts and per-tag
  weight sums in Spark's aggregation state; a profile becomes visible once
  its user is active;
* ``recommend_requests_stream``: each micro-batch of requests is answered
  from a fixed content model;
* ``trending_stream``: a decaying score per restaurant, kept relative to a fixed
  date so that late reviews simply add their share.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinerec.functions.ratings import is_train, polarity, truncate_stars
from dinerec.functions.vectors import snap_zero
from dinerec.operators import ratings
from dinerec.plans import content
from dinerec.sources import ingest
from dinerec.sources.tables import REQUEST_SCHEMA, REVIEW_SCHEMA
from dinerec.streaming.sinks import batch_writer, read_batches, read_latest, snapshot_if_due

# Files read per micro-batch; bounds the size of one batch on a large backlog.
MAX_FILES_PER_TRIGGER = 100


def parquet_stream(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files at ``path`` (a folder, or a single file) as a stream with ``schema``.

    A file source watches a folder; a single-file table is watched through
    its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent().toString()))
    return reader.parquet(path)


def review_stream(spark: SparkSession, path: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The review feed under ``path`` as a stream, with the declared schema."""
    return parquet_stream(spark, path, REVIEW_SCHEMA, max_files)


def request_stream(spark: SparkSession, path: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Recommendation requests under ``path`` as a stream."""
    return parquet_stream(spark, path, REQUEST_SCHEMA, max_files)


# Schema, keys and values of the running aggregates' outputs.
COUNTS_OUTPUT = ("user_id STRING, n_ratings BIGINT", ["user_id"], ["n_ratings"])
SUMS_OUTPUT = ("user_id STRING, tag STRING, total DOUBLE", ["user_id", "tag"], ["total"])

TRENDS_OUTPUT = ("business_id STRING, n_reviews BIGINT, weight DOUBLE, latest TIMESTAMP_NTZ", ["business_id"], ["n_reviews", "weight", "latest"])

# A review counts half after this many days. Weights are kept as of the given date; doubles hold
# them for some 80 years from then.
HALF_LIFE_DAYS = 30
WEIGHTS_AS_OF = "2010-01-01"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Start stateful queries with the RocksDB state store, then restore the setting.

    Deduplication and running aggregates keep one state row per key seen so
    far; RocksDB keeps that state on local disk with changes in the
    checkpoint, instead of in executor memory.  A query records its provider
    in its checkpoint, so a restarted query keeps the one it began with.
    """
    previous = spark.conf.get(_PROVIDER_KEY, None)
    spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_PROVIDER_KEY)
        else:
            spark.conf.set(_PROVIDER_KEY, previous)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_reviews_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the clean and quarantine queries; with ``available_now`` run them to the end."""
    flagged = review_stream(spark, source).withColumn(ingest.REASON, ingest.review_problem())
    clean = flagged.where(F.col(ingest.REASON).isNull()).drop(ingest.REASON).dropDuplicates(["review_id"])
    bad = flagged.where(F.col(ingest.REASON).isNotNull())
    queries = []
    for name, df in (("clean", clean), ("quarantine", bad)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        with disk_backed_state(spark):
            queries.append(writer.start())
    if available_now:
        for q in queries:
            _run(q)
    return queries


def ratings_per_user_stream(
    spark: SparkSession, source: str, catalog: DataFrame, out_dir: str, checkpoint_dir: str
) -> None:
    """Run the running per-user count of in-catalog ratings over everything available."""
    ids = catalog.select("business_id").distinct()
    rows = ratings.usable_ratings(review_stream(spark, source)).join(ids, "business_id", "inner")
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    with disk_backed_state(spark):
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(batch_writer(out_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    _run(query)
    snapshot_if_due(spark, out_dir, *COUNTS_OUTPUT)


def read_ratings_per_user(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: ``(user_id, n_ratings)``."""
    return read_latest(spark, out_dir, *COUNTS_OUTPUT)


def user_profiles_stream(
    spark: SparkSession, source: str, item_tf: DataFrame, out_dir: str, checkpoint_dir: str
) -> None:
    """Run the running activity counts and tag weight sums over everything available.

    Every content rating adds 1 to its user's count (the row with a NULL tag);
    a training rating also adds ``polarity * tf`` to each tag of its item.
    """
    packed_tf = item_tf.groupBy("business_id").agg(
        F.collect_list(F.struct("tag", "tf")).alias("tf_entries")
    )
    rows = ratings.usable_ratings(review_stream(spark, source)).join(packed_tf, "business_id", "inner")
    stars = truncate_stars(F.col("stars"))
    count_entry = F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit(1.0).alias("w")))
    weight_entries = F.transform(
        "tf_entries", lambda e: F.struct(e["tag"].alias("tag"), (polarity(stars) * e["tf"]).alias("w"))
    )
    entries = F.when(is_train(F.col("review_id")), F.concat(count_entry, weight_entries)).otherwise(count_entry)
    contributions = rows.select("user_id", F.explode(entries).alias("e")).select("user_id", "e.tag", "e.w")
    sums = contributions.groupBy("user_id", "tag").agg(F.sum("w").alias("total"))
    with disk_backed_state(spark):
        query = (
            sums.writeStream.outputMode("update")
            .foreachBatch(batch_writer(out_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    _run(query)
    snapshot_if_due(spark, out_dir, *SUMS_OUTPUT)


def read_user_profiles(
    spark: SparkSession, out_dir: str, min_ratings: int = ratings.MIN_USER_RATINGS
) -> DataFrame:
    """Current profiles of active users: ``(user_id, tag, weight)``."""
    latest = read_latest(spark, out_dir, *SUMS_OUTPUT)
    active = latest.where(F.col("tag").isNull() & (F.col("total") >= min_ratings)).select("user_id")
    weights = latest.where(F.col("tag").isNotNull())
    return weights.join(active, "user_id", "left_semi").select(
        "user_id", "tag", snap_zero(F.col("total")).alias("weight")
    )


def _half_lives(date: Column) -> Column:
    """Half-lives between ``WEIGHTS_AS_OF`` and ``date``, to the microsecond."""
    micros = F.unix_micros(date.cast("timestamp")) - F.unix_micros(F.lit(WEIGHTS_AS_OF).cast("timestamp_ntz").cast("timestamp"))
    return micros / (HALF_LIFE_DAYS * 86400e6)


def trending_stream(spark: SparkSession, source: str, catalog: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run the decaying attention score of every catalog restaurant over everything available.

    Each review_id counts once, however late a repeated delivery comes: the state
    holds every id seen.
    """
    ids = catalog.select("business_id").distinct()
    reviews = review_stream(spark, source).where("date IS NOT NULL").join(ids, "business_id", "inner")
    scores = (
        reviews.select("review_id", "business_id", "date")
        .dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(F.pow(F.lit(2.0), _half_lives(F.col("date")))).alias("weight"), F.max("date").alias("latest"))
    )
    with disk_backed_state(spark):
        query = (
            scores.writeStream.outputMode("update")
            .foreachBatch(batch_writer(out_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    _run(query)
    snapshot_if_due(spark, out_dir, *TRENDS_OUTPUT)


def read_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current scores as of the latest review: ``(business_id, n_reviews, score)``."""
    current = read_latest(spark, out_dir, *TRENDS_OUTPUT)
    latest = current.agg(F.max("latest").alias("now"))  # one row
    score = F.col("weight") / F.pow(F.lit(2.0), _half_lives(F.col("now")))
    return current.join(F.broadcast(latest)).select("business_id", "n_reviews", score.alias("score"))


def recommend_requests_stream(
    spark: SparkSession, source: str, model: content.ContentModel, out_dir: str, checkpoint_dir: str
) -> None:
    """Answer every available request with its user's top ``k`` unseen items."""

    def answer(batch: DataFrame, batch_id: int) -> DataFrame:
        requests = batch.where(F.col("user_id").isNotNull()).select("request_id", "user_id", "k")
        # The largest k of the batch bounds every user's ranking, so Spark keeps
        # at most that many rows per user before sorting.
        largest = requests.agg(F.max("k").alias("k")).first()["k"] or 0
        ranked = content.ranked_recommendations(model, requests.select("user_id"), k=max(int(largest), 1))
        return (
            requests.join(ranked, "user_id", "inner")
            .where(F.col("rank") <= F.col("k"))
            .select("request_id", "user_id", "business_id", "prediction", F.col("rank").cast("int").alias("rank"))
        )

    query = (
        request_stream(spark, source)
        .writeStream.foreachBatch(batch_writer(out_dir, answer))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(
        spark, out_dir, "request_id BIGINT, user_id STRING, business_id STRING, prediction DOUBLE, rank INT"
    )
    return rows.dropDuplicates(["request_id", "rank"]).select(
        "request_id", "user_id", "business_id", "prediction", "rank"
    )


__all__ = [
    "ingest_reviews_stream",
    "ratings_per_user_stream",
    "read_answers",
    "read_ratings_per_user",
    "read_trending",
    "read_user_profiles",
    "recommend_requests_stream",
    "trending_stream",
    "user_profiles_stream",
]
