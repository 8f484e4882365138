"""Clean and pack a document corpus in five written stages.

Language identification, quality rules, exact and near deduplication and packing
run one after the other; each stage reads what the one before it wrote.

Stages decide by row, not by ``doc_id``: one row of each group of copies stays even
if the copies share an id, and rows without an id are treated like others.  Null
texts have no language and go first.  An empty table passes through empty; extra
columns are carried along until packing, whatever their names.  Packing counts
tokens with the tokenizer in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerec.llm import exact_dedup, jobs, language, quality, simhash
from dinerec.session import stored

# Least probability of the predicted language.
MIN_LANGUAGE_SCORE = 0.5
# Words of a shingle and differing bits of two fingerprints that are still near.
SHINGLE_WORDS, RADIUS = 4, 4


def keep_chosen(docs: DataFrame, content: Column, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``content`` and id are in ``chosen``, one row for each.

    ``chosen`` holds the columns ``content`` and ``doc_id``.  Joining on both spreads a large group
    of copies over all tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), content.alias("content"), F.col("doc_id").cast("long").alias("id"))
    chosen = chosen.select(F.col("content").alias("chosen"), F.col("doc_id").alias("chosen_id")).distinct()
    found = rows.join(chosen, (F.col("content") == F.col("chosen")) & F.col("id").eqNullSafe(F.col("chosen_id")), "left_semi")
    return found.dropDuplicates(["content", "id"]).select("row.*")


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace ``lang`` by the predicted language; documents without a clear one go."""
    model = language.fit_language_model(docs)
    found = docs.select(F.struct("*").alias("row"), language.language_of("text", model).alias("found")).where(
        (F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)
    )
    return found.select(F.col("row").withField("lang", F.col("found.lang_pred")).alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text, the one with the largest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return keep_chosen(docs, digest, kept.withColumnRenamed("text_sha256", "content"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    kept = simhash.near_duplicates(docs, SHINGLE_WORDS, RADIUS).where("kept")
    fingerprint = simhash.fingerprint_of("text", SHINGLE_WORDS)
    return keep_chosen(docs, fingerprint, kept.withColumn("content", F.conv("fingerprint", 16, -10).cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return jobs.pack_by_tokens(docs)


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", apply_quality_rules),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
