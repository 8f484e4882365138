"""The corpus pipeline: every stage keeps the table's columns and takes effect."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from dinerec.session import stored


def test_stages_on_sample_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        assert 0 < docs.count() <= left
        left = docs.count()
    assert docs.select("text").distinct().count() == left
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == left


def test_empty_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_repeated_and_missing_ids(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), "stage")
    kept = docs.select("doc_id").orderBy("doc_id").limit(3).collect()
    twice, unnamed = kept[0].doc_id, kept[1].doc_id
    # Made up: one clean document is delivered twice under its id, another has no id.
    named = docs.withColumn("doc_id", F.when(F.col("doc_id") != unnamed, F.col("doc_id")))
    named.union(docs.where(F.col("doc_id") == twice)).write.parquet(f"{tmp_path}/documents.parquet")
    delivered = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, delivered, str(tmp_path))
        assert left.count() == docs.count()
        assert left.where(F.col("doc_id") == twice).count() == left.where("doc_id IS NULL").count() == 1
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.apply_quality_rules):
        assert stage(spark, delivered, str(tmp_path)).where("doc_id IS NULL").count() == 1
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert packed.where(F.col("doc_id") == twice).count() == packed.where("doc_id IS NULL").count() == 1


def test_any_column_names_and_any_partitioning(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    clashing = ["row", "lang_pred", "score", "found", "content", "id", "kept", "n_words", "base_failed", "carried_0", "fingerprint"]
    named = docs.select("*", *(F.lit(1).alias(name) for name in clashing)).repartition(7)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, named = (stored(stage(spark, rows, small_dir), "stage") for rows in (docs, named))
        assert named.columns == docs.columns + clashing
        assert sorted(map(tuple, named.select(docs.columns).collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
