"""Streaming jobs survive a restart: a second run over more input resumes exactly."""

from __future__ import annotations

import tempfile

import pytest

from dinerec.operators import catalog, ratings
from dinerec.plans import content
from dinerec.sources import ingest, tables
from dinerec.sources.models import subfolders
from dinerec.streaming import pipelines, sinks


@pytest.fixture(scope="module")
def feed_dir(spark, small_dir):
    """The review feed cut into four files, in arrival order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="dinerec-feed-")
    raw = tables.read_review_table(spark, tables.table_path(small_dir, tables.REVIEWS))
    rows = raw.collect()
    quarter = (len(rows) + 3) // 4
    for i in range(4):
        part = spark.createDataFrame(rows[i * quarter:(i + 1) * quarter], tables.REVIEW_SCHEMA)
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _copy_parts(spark, feed_dir, target, parts):
    for i in parts:
        spark.read.schema(tables.REVIEW_SCHEMA).parquet(f"{feed_dir}/part{i}").coalesce(1).write.parquet(
            f"{target}/part{i}"
        )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, small_dir, feed_dir):
    source = tempfile.mkdtemp(prefix="dinerec-src-")
    work = tempfile.mkdtemp(prefix="dinerec-work-")
    _copy_parts(spark, feed_dir, source, [0, 1])
    pipelines.ingest_reviews_stream(spark, f"{source}/*", f"{work}/out", f"{work}/ck")
    _copy_parts(spark, feed_dir, source, [2, 3])
    pipelines.ingest_reviews_stream(spark, f"{source}/*", f"{work}/out", f"{work}/ck")
    got = spark.read.schema(tables.REVIEW_SCHEMA).parquet(f"{work}/out/clean")
    raw = tables.read_review_table(spark, tables.table_path(small_dir, tables.REVIEWS))
    assert _rows(got) == _rows(ingest.validate_reviews(raw).clean)


def test_counts_stream_resumes(spark, small_dir, feed_dir):
    source = tempfile.mkdtemp(prefix="dinerec-src-")
    work = tempfile.mkdtemp(prefix="dinerec-work-")
    items = tables.read_items(spark, tables.table_path(small_dir, tables.BUSINESSES))
    cat = catalog.select_catalog(items)
    for parts in ([0], [1, 2], [3]):
        _copy_parts(spark, feed_dir, source, parts)
        pipelines.ratings_per_user_stream(spark, f"{source}/*", cat, f"{work}/out", f"{work}/ck")
    got = pipelines.read_ratings_per_user(spark, f"{work}/out")
    reviews = tables.read_reviews(spark, tables.table_path(small_dir, tables.REVIEWS))
    expected = ratings.ratings_per_user(ratings.restrict_to_catalog(ratings.usable_ratings(reviews), cat))
    assert _rows(got) == _rows(expected)


def test_snapshots_replace_the_batches_they_cover(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_BATCHES", 2)
    out, write = f"{tmp_path}/out", sinks.batch_writer(f"{tmp_path}/out")
    output = ("k STRING, n INT", ["k"], ["n"])
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("a", 3), (None, 7)]]):
        write(spark.createDataFrame(rows, output[0]), batch_id)
        sinks.snapshot_if_due(spark, out, *output)
    assert len(subfolders(spark, f"{out}/_snapshots")) == 2
    current = {("a", 3), ("b", 1), ("c", 1), (None, 7)}
    assert {tuple(r) for r in sinks.read_latest(spark, out, *output).collect()} == current
    # An interrupted snapshot is passed over, and later batches still count.
    spark.createDataFrame([("a", 0)], output[0]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{out}/_snapshots/{9:012d}-interrupted")
    write(spark.createDataFrame([("b", 5)], output[0]), 4)
    assert {tuple(r) for r in sinks.read_latest(spark, out, *output).collect()} == current - {("b", 1)} | {("b", 5)}


def test_profile_stream_matches_batch(spark, small_dir, feed_dir, monkeypatch):
    source = tempfile.mkdtemp(prefix="dinerec-src-")
    work = tempfile.mkdtemp(prefix="dinerec-work-")
    items = tables.read_items(spark, tables.table_path(small_dir, tables.BUSINESSES))
    reviews = tables.read_reviews(spark, tables.table_path(small_dir, tables.REVIEWS))
    model = content.build_content_model(items, reviews)
    monkeypatch.setattr(sinks, "SNAPSHOT_BATCHES", 1)
    for parts in ([0, 1], [2, 3]):
        _copy_parts(spark, feed_dir, source, parts)
        pipelines.user_profiles_stream(spark, f"{source}/*", model.tf, f"{work}/out", f"{work}/ck")
    got = {(r.user_id, r.tag): r.weight for r in pipelines.read_user_profiles(spark, f"{work}/out").collect()}
    expected = {(r.user_id, r.tag): r.weight for r in model.profiles.collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-9)


def test_request_stream_answers_each_request_once_across_restarts(spark, medium_dir):
    items = tables.read_items(spark, tables.table_path(medium_dir, tables.BUSINESSES))
    reviews = tables.read_reviews(spark, tables.table_path(medium_dir, tables.REVIEWS))
    model = content.build_content_model(items, reviews, materialize_tables=True)
    requests = tables.read_requests(spark, tables.table_path(medium_dir, tables.REQUESTS)).collect()
    source = tempfile.mkdtemp(prefix="dinerec-req-")
    work = tempfile.mkdtemp(prefix="dinerec-work-")
    half = len(requests) // 2
    for i, part in enumerate((requests[:half], requests[half:])):
        spark.createDataFrame(part, tables.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{source}/part{i}")
        pipelines.recommend_requests_stream(spark, f"{source}/*", model, f"{work}/out", f"{work}/ck")
    # A third run with no new input must not answer anything twice.
    pipelines.recommend_requests_stream(spark, f"{source}/*", model, f"{work}/out", f"{work}/ck")
    got = pipelines.read_answers(spark, f"{work}/out")
    raw = pipelines.read_batches(
        spark, f"{work}/out", "request_id BIGINT, user_id STRING, business_id STRING, prediction DOUBLE, rank INT"
    )
    assert raw.count() == got.count()
    ranked = content.ranked_recommendations(model, spark.createDataFrame(requests, tables.REQUEST_SCHEMA), k=None)
    expected = sorted(
        (q.request_id, r.business_id, r.rank)
        for q in requests if q.user_id is not None
        for r in ranked.where(ranked.user_id == q.user_id).collect() if r.rank <= q.k
    )
    assert sorted((r.request_id, r.business_id, r.rank) for r in got.collect()) == expected
    assert expected
