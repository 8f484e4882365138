"""Validated ingest of the raw business dump and review feed.

Both ingests keep raw values unchanged (no trimming, case folding or Unicode
normalisation), because the downstream filters compare exactly.  Rows that
cannot be used go to a quarantine table with a reason instead of being
silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerec.session import broadcast_if_small, materialize

REASON = "reason"


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame


def review_problem(stars_min: float = 1.0, stars_max: float = 5.0) -> Column:
    """The first reason a review row is unusable, or NULL for a valid row."""
    return (
        F.when(F.col("review_id").isNull(), F.lit("missing review_id"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("business_id").isNull(), F.lit("missing business_id"))
        .when(F.col("stars").isNull(), F.lit("missing stars"))
        .when(F.isnan("stars"), F.lit("stars not a number"))
        .when((F.col("stars") < stars_min) | (F.col("stars") > stars_max), F.lit("stars out of range"))
    )


def validate_reviews(reviews: DataFrame) -> IngestResult:
    """Split the raw feed into clean rows (one per review_id) and quarantined rows.

    Repeated deliveries agree in every column, so any copy may be kept.  The
    repeated ids are found from the id column alone; only their rows are
    deduplicated, and when the ids are few enough to broadcast all other rows
    pass through without a shuffle.
    """
    flagged = reviews.withColumn(REASON, review_problem())
    valid = flagged.where(F.col(REASON).isNull()).drop(REASON)
    repeated = valid.groupBy("review_id").count().where("count > 1").select("review_id")
    repeated = broadcast_if_small(materialize(repeated))
    clean = valid.join(repeated, "review_id", "left_anti").unionByName(
        valid.join(repeated, "review_id", "left_semi").dropDuplicates(["review_id"])
    )
    quarantine = flagged.where(F.col(REASON).isNotNull())
    return IngestResult(clean, quarantine)


def validate_businesses(businesses: DataFrame) -> IngestResult:
    """Keep businesses whose id is present and occurs once; quarantine the rest.

    Rows with a NULL id never enter the grouping, so they cannot pile up in
    one task.
    """
    keyed = businesses.where(F.col("business_id").isNotNull())
    repeated = (
        keyed.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("business_id")
    )
    clean = keyed.join(repeated, "business_id", "left_anti").select(*businesses.columns)
    quarantine = businesses.where(F.col("business_id").isNull()).withColumn(
        REASON, F.lit("missing business_id")
    ).unionByName(
        keyed.join(repeated, "business_id", "left_semi").withColumn(REASON, F.lit("repeated business_id"))
    )
    return IngestResult(clean, quarantine)


def write_result(result: IngestResult, out_dir: str, overwrite: bool = False) -> None:
    """Write ``clean`` and ``quarantine`` as Parquet under ``out_dir``."""
    mode = "overwrite" if overwrite else "errorifexists"
    result.clean.write.mode(mode).parquet(f"{out_dir}/clean")
    result.quarantine.write.mode(mode).parquet(f"{out_dir}/quarantine")
