"""Tag features of catalog items: tag sets, IDF, unit TF and TF-IDF vectors.

Vectors are kept long and sparse, one row per (business_id, tag) an item
carries; an absent tag weighs 0 and has no row.  The IDF is the unsmoothed
``log10(N / df)`` over the tagged catalog, so a tag on every item weighs 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.functions.tags import STOP_TAGS, tag_set
from dinerec.session import broadcast_if_small


def item_tag_sets(catalog: DataFrame, stop_tags: Sequence[str] = STOP_TAGS, sep: str = ",") -> DataFrame:
    """``(business_id, tags, n_tags)`` for every catalog item, tags possibly empty."""
    tags = tag_set(F.col("categories"), stop_tags, sep)
    return (
        catalog.select("business_id", F.coalesce(tags, F.array().cast("array<string>")).alias("tags"))
        .withColumn("n_tags", F.size("tags"))
    )


def drop_untagged_items(tag_sets: DataFrame) -> DataFrame:
    """Items whose tag set is not empty."""
    return tag_sets.where(F.col("n_tags") > 0)


def item_tags(tag_sets: DataFrame) -> DataFrame:
    """``(business_id, tag)``: one row per distinct tag of each item."""
    return tag_sets.select("business_id", F.explode("tags").alias("tag"))


def tag_vocabulary(tags: DataFrame) -> DataFrame:
    """Distinct tags over all items."""
    return tags.select("tag").distinct()


def corpus_size(tag_sets: DataFrame) -> DataFrame:
    """``n_items``: the number of tagged items, the N of the IDF."""
    return drop_untagged_items(tag_sets).agg(F.count_distinct("business_id").alias("n_items"))


def tag_document_frequency(tags: DataFrame) -> DataFrame:
    """``(tag, df)``: the number of items carrying each tag."""
    return tags.groupBy("tag").agg(F.count_distinct("business_id").alias("df"))


def tag_idf(tags: DataFrame, tag_sets: DataFrame) -> DataFrame:
    """``(tag, df, idf)`` with ``idf = log10(N / df)`` and N the tagged item count."""
    # N is a scalar subquery: computed once and folded into the projection.
    n_items = corpus_size(tag_sets).scalar()
    return tag_document_frequency(tags).select(
        "tag",
        "df",
        F.log10(n_items.cast("double") / F.col("df").cast("double")).alias("idf"),
    )


def item_norms(tag_sets: DataFrame) -> DataFrame:
    """``(business_id, n_tags, norm)``: the length of each tagged item's 0/1 vector."""
    return drop_untagged_items(tag_sets).select(
        "business_id", "n_tags", F.sqrt(F.col("n_tags").cast("double")).alias("norm")
    )


def item_tf(tag_sets: DataFrame) -> DataFrame:
    """``(business_id, tag, tf)`` with ``tf = 1/sqrt(n_tags)``: unit-length tag vectors."""
    return drop_untagged_items(tag_sets).select(
        "business_id",
        F.explode("tags").alias("tag"),
        (F.lit(1.0) / F.sqrt(F.col("n_tags").cast("double"))).alias("tf"),
    )


def item_tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(business_id, tag, weight)`` with ``weight = tf * idf``, not normalised again.

    The IDF table has one row per vocabulary tag and is broadcast after a size check.
    """
    return tf.join(broadcast_if_small(idf.select("tag", "idf")), "tag", "inner").select(
        "business_id", "tag", (F.col("tf") * F.col("idf")).alias("weight")
    )


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a sorted Python list, for wide exports only: it names their columns."""
    return [r["tag"] for r in vocabulary.orderBy("tag").collect()]


def wide_names(vocabulary: list[str], key: str) -> list[str]:
    """Column names of a wide export: the tags themselves, numbered where case alone tells them apart.

    Column names ignore case, tags do not: of ``Bars`` and ``bars`` the second
    becomes ``bars (2)``.  ``key`` is the name of the export's key column.
    """
    taken = {key.lower()}
    names = []
    for tag in vocabulary:
        name, number = tag, 2
        while name.lower() in taken:
            name, number = f"{tag} ({number})", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def multi_hot(tags: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Wide 0/1 table: one row per tagged item, one column per vocabulary tag (see ``wide_names``)."""
    wide = tags.groupBy("business_id").pivot("tag", vocabulary).agg(F.count(F.lit(1)))
    return wide.toDF("business_id", *wide_names(vocabulary, "business_id")).fillna(0)
