"""Token counts without tokenising documents.

For a tokenizer that drops white space, the pieces of a text depend only on its
pre-tokens, the runs of characters between white space.  Each distinct pre-token
of the corpus is tokenised once, and a document's count is the sum over its
pre-token frequencies; no token id is ever stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dinerec.session import stored

# Pre-tokens that make up at least one in so many of all occurrences are looked up in the tasks
# (there can be at most this many of them); the others are joined.
COMMON_SHARE = 1_000_000
# Distinct pre-tokens a task counts before it passes them on.
COUNTED_AT_ONCE = 1 << 19


def pre_tokens(text: pa.Scalar) -> list[bytes]:
    """The runs between ASCII white space of a binary scalar, in UTF-8; none for null."""
    return (text.as_py() or b"").split()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, shared by the tasks that run in one Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()  # a definition may store both
    tokenizer.no_padding()
    return tokenizer


def distinct_pre_tokens(texts: DataFrame, definition: str) -> DataFrame:
    """``(pre_token, occurrences, n_tokens)`` of every distinct pre-token in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            keys = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.record_batch([keys, pa.array(list(counts.values()), pa.int64())], ["pre_token", "occurrences"])

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                counts.update(pre_tokens(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.record_batch([*batch.columns, pa.array(map(len, found), pa.int32())], ["pre_token", "occurrences", "n_tokens"])

    return (
        texts.select("text")
        .mapInArrow(count, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(tokenise, "pre_token string, occurrences long, n_tokens int")
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count every whole text's tokens: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is the path of a tokenizer definition in JSON, read where the
    job is submitted.  Counts equal those of the tokenizers library without added
    begin or end tokens; special tokens written in a text count as one each.

    Frequent pre-tokens are summed in the tasks from a table of proven size; a
    document's rare ones are joined to the table of distinct pre-tokens, whose
    keys are rare by construction and so never skewed.

    * A null or empty text has no bytes and no tokens.
    * Repeated rows all appear; an empty table gives an empty result; further columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    distinct = stored(distinct_pre_tokens(docs, definition), "pre-tokens")
    total = distinct.agg(F.sum("occurrences")).first()[0] or 0
    is_common = F.col("occurrences") * COMMON_SHARE >= total
    common = {row[0].encode(): row[1] for row in distinct.where(is_common).select("pre_token", "n_tokens").toLocalIterator()}

    def sum_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with each document's common sum, and one for each of its rare pre-tokens."""
        for batch in batches:
            keys, frequencies, sums, owners, heads = [], [], [], [], []
            for owner, text in enumerate(batch.column("text").cast(pa.binary())):
                counts = Counter(pre_tokens(text))
                rare = [pre_token for pre_token in counts if pre_token not in common]
                frequencies.append(0)
                frequencies += map(counts.pop, rare)
                keys.append(b" %d" % batch.column("row")[owner].as_py())  # holds a blank, so no pre-token equals it
                keys += rare
                sums.append(sum(map(mul, counts.values(), map(common.__getitem__, counts))))
                sums += repeat(0, len(rare))
                owners += repeat(owner, len(rare) + 1)
                heads.append(owner)
                heads += repeat(None, len(rare))
            # A document's id and size go with its first row only.
            named = [
                batch.column("row").take(pa.array(owners, pa.int64())),
                *(batch.column(name).take(pa.array(heads, pa.int64())) for name in ("doc_id", "n_bytes")),
            ]
            added = [pa.array(keys, pa.binary()).cast(pa.string()), pa.array(frequencies, pa.int32()), pa.array(sums, pa.int64())]
            yield pa.record_batch([*named, *added], ["row", "doc_id", "n_bytes", "pre_token", "frequency", "common"])

    counted = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    ).mapInArrow(sum_common, "row long, doc_id long, n_bytes long, pre_token string, frequency int, common long")
    return (
        counted.join(distinct.where(~is_common).select("pre_token", "n_tokens"), "pre_token", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("common") + F.coalesce(F.col("frequency") * F.col("n_tokens"), F.lit(0))).alias("n_tokens"),
        )
        .drop("row")
    )
