"""What the jobs write: profiles, wide tables and the ALS model store."""

from __future__ import annotations

import math

import pytest

from dinerec.operators import features, profiles
from dinerec.plans import  jobs


def written(monkeypatch, tmp_path):
    """Have the jobs write under ``tmp_path`` and return the folder of a job's name."""
    monkeypatch.setattr(jobs, "new_work_dir", lambda spark, name: f"{tmp_path}/{name}")
    return lambda name: f"{tmp_path}/{name}"


def test_content_job_writes_scorable_profiles_and_those_of_its_targets(spark, medium_dir, monkeypatch, tmp_path):
    folder = written(monkeypatch, tmp_path)("content_job")
    jobs.content_job(spark, medium_dir)
    rows = lambda df: sorted((r.user_id, r.tag, round(r.weight, 9)) for r in df.collect())
    everyone = jobs.user_profiles(spark, medium_dir)
    scorable = jobs.drop_empty_profiles(spark, medium_dir)
    stored = spark.read.parquet(f"{folder}/profiles")
    assert rows(stored) == rows(everyone.join(scorable, "user_id", "left_semi")) != []
    requests = spark.read.parquet(f"{medium_dir}/rec_requests.parquet")
    targets = spark.read.parquet(f"{folder}/target_profiles")
    assert targets.columns == ["user_id", "tag", "weight"]
    assert rows(targets) == rows(stored.join(requests, "user_id", "left_semi")) != []


def test_recommendation_store_is_written(spark, medium_dir, monkeypatch, tmp_path):
    folder = written(monkeypatch, tmp_path)("content_recommendations")
    returned = jobs.recommend_content_all_users(spark, medium_dir)
    assert sorted(returned.collect()) == sorted(spark.read.parquet(folder).collect()) != []


def test_wide_tables_keep_tags_that_differ_only_in_case(spark, tmp_path):
    # Made-up items and profiles; one tag is also the name of the key column.
    tags = spark.createDataFrame([("a", "Bars"), ("a", "bars"), ("b", "bars"), ("b", "user_id")], "business_id STRING, tag STRING")
    vocabulary = features.vocabulary_list(features.tag_vocabulary(tags))
    features.multi_hot(tags, vocabulary).write.parquet(f"{tmp_path}/hot")
    hot = spark.read.parquet(f"{tmp_path}/hot").orderBy("business_id")
    assert hot.columns == ["business_id", "Bars", "bars (2)", "user_id"]
    assert [tuple(r) for r in hot.collect()] == [("a", 1, 1, 0), ("b", 0, 1, 1)]
    weights = spark.createDataFrame([("u", "Bars", 0.5), ("u", "bars", -1.0), ("v", "Bars", 2.0)], "user_id STRING, tag STRING, weight DOUBLE")
    profiles.export_profiles(weights, weights.where("user_id = 'u'"), vocabulary).write.parquet(f"{tmp_path}/profiles")
    wide = spark.read.parquet(f"{tmp_path}/profiles")
    assert wide.columns == ["user_id", "Bars", "bars (2)", "user_id (2)"]
    assert [tuple(r) for r in wide.collect()] == [("u", 0.5, -1.0, 0.0)]
