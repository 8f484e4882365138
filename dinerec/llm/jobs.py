"""The corpus operators applied to whole tables.

Each job takes the session and the folder of tables and returns a DataFrame; jobs
that need a tokenizer read it from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerec.llm import byte_bpe, chat, exact_dedup, language, licenses, packing, passages, periodic_runs, quality, simhash, token_counts, warc
from dinerec.session import new_work_dir, removed_with_session

# Longest document, in tokens, that fits a training context.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def conversation_digests(conversations: DataFrame, rank_file: str) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted output alone."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("formatted").to_pylist()
            for conversation, formatted, learned in zip(batch.column("conv_id").to_pylist(), texts, chat.learned_texts(batch), strict=True):
                turns = chat.read_turns(formatted)
                rows.append(
                    {
                        "conv_id": conversation,
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                        "loss_chars": len(learned),
                        "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(formatted),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )
    return chat.format_conversations(conversations, rank_file).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_texts(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_by_tokens(docs: DataFrame) -> DataFrame:
    """Every document's place in training sequences of ``CONTEXT_TOKENS`` tokens."""
    size = packing.n_tokens_of("text", _tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return packing.pack_documents(docs, capacity=CONTEXT_TOKENS, size=size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return pack_by_tokens(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    held_out = language.in_held_out_fold("doc_id")
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe every record as read back from them."""
    folder = removed_with_session(spark, new_work_dir(spark, "warc"))
    index = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, notice string")
    return licenses.find_licenses(_table(spark, tables_dir, "documents"), templates)


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among the documents, and the row that stays of each group."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a training context."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when passages that occur more than once go, as a digest."""
    return passages.remove_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run of words, and digests of all runs and of the collapsed text."""
    # Negated starts and periods make the greatest struct the longest run, the first of equal ones.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"], run.alias("run"))))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (
        periodic_runs.collapse_runs(docs)
        .withColumn("longest", longest["run"])
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *(f"longest.{name}" for name in ("start", "length", "period")),
            F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
