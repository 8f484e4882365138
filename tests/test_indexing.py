"""Dense indexes: positions in sort order across many sorted partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from dinerec.operators import indexing


def test_dense_index_spans_partitions(spark):
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Made-up keys with many repeated counts, so the tie-break decides order.
        df = spark.range(0, 5000, numPartitions=7).select(
            F.concat(F.lit("k"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("key"),
            (F.col("id") % 13).alias("n"),
        )
        out = indexing.dense_index(df, [F.col("n").desc(), F.col("key").asc()], "idx").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    expected = sorted(((r.n, r.key) for r in out), key=lambda t: (-t[0], t[1]))
    got = sorted(out, key=lambda r: r.idx)
    assert [r.idx for r in got] == list(range(5000))
    assert [(r.n, r.key) for r in got] == expected


def test_dense_index_of_empty_table(spark):
    df = spark.createDataFrame([], "key STRING")
    assert indexing.dense_index(df, [F.col("key").asc()], "idx").count() == 0
