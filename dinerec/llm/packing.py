"""Best-fit packing of documents into training sequences, under conflict constraints.

A sequence never holds two documents of one source or of one duplicate cluster.
Open bins are ordered by the room they have left and carry bitmaps of both; a
document goes to the tightest bin that has room and no conflict.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerec.llm.byte_bpe import SPLIT_PATTERN
from dinerec.session import materialize

# Tokens of a training sequence.
SEQUENCE_TOKENS = 2048
# Expected pieces packed together; a task's memory and search are bounded by this.
SHARD_PIECES = 4096


def best_fit(pieces: list[tuple[int, object, object]], capacity: int) -> list[int]:
    """Bin number of every ``(length, source, cluster)`` piece, longest first.

    ``bins`` is sorted by residual, then bin number.  The search starts at the
    first bin with enough room and moves to the next larger residual until the
    bitmaps show no conflict, so the bin found is the tightest compatible one.
    Only sources and clusters that occur twice need a bit.  Null sources and
    clusters never conflict.
    """

    def bits(column: int) -> dict[object, int]:
        counts = Counter(piece[column] for piece in pieces if piece[column] is not None)
        return {value: 1 << i for i, value in enumerate(v for v, n in counts.items() if n > 1)}

    source_bits, cluster_bits = bits(1), bits(2)
    bins: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    chosen = [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[i]
        source, cluster = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        at = bisect_left(bins, (length, -1))
        while at < len(bins) and (sources[bins[at][1]] & source or clusters[bins[at][1]] & cluster):
            at += 1
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[number] |= source
        clusters[number] |= cluster
        if room > length:
            insort(bins, (room - length, number))
        chosen[i] = number
    return chosen


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The vocabulary's encoding, shared by the tasks that run in one Python worker."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def n_tokens_of(text: str, rank_file: str) -> Column:
    """Number of tokens of the column ``text``, 0 for null.

    ``rank_file`` is the path of a vocabulary in tiktoken's format, read where the job is submitted.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks).encode_ordinary
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return count.asNondeterministic()(text)  # so that no plan evaluates it twice


def pack_documents(docs: DataFrame, cluster: Column | None = None, capacity: int = SEQUENCE_TOKENS, size: Column | None = None) -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` tokens.

    Reads ``doc_id``, ``text`` and ``source``.  ``size`` is a document's number of
    tokens, as a tokenizer counts them; by default every UTF-8 byte is a token.
    ``cluster`` names its duplicate cluster, by default the digest of its text.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` (tokens
    of the document), ``bin_id`` and ``bin_offset``, where the piece begins in its sequence.

    A document longer than a sequence fills whole sequences of its own and only
    its last piece is packed with others.  Pieces are dealt to shards of bounded
    size by a hash of their id and packed per shard, so a source or cluster of
    any size is spread evenly.

    * Null and empty texts give one piece of length 0, which still takes part in conflicts.
    * A null ``source`` conflicts with nothing; rows without ``doc_id`` are packed like others.
    * Repeated rows all appear; they share a cluster and so never share a sequence.
    * An empty table gives an empty result; further columns are ignored.
    """
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0))
    digest = F.xxhash64(F.coalesce("text", F.lit(""))) if cluster is None else cluster
    # Rows without an id are dealt by their position.
    deal = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.monotonically_increasing_id()), F.lit("shard"))
    rows = materialize(
        docs.select(F.col("doc_id").cast("long"), "source", digest.alias("cluster"), size.cast("long").alias("size"), deal.alias("deal"))
    )
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0))
    shards = -(-rows.count() // SHARD_PIECES) or 1
    tails = rows.withColumn("piece", last).withColumn("shard", F.pmod("deal", F.lit(shards)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("cluster", "ascending")])
        lengths = [size - piece * capacity for size, piece in zip(table["size"].to_pylist(), table["piece"].to_pylist(), strict=True)]
        numbers = best_fit(list(zip(lengths, table["source"].to_pylist(), table["cluster"].to_pylist(), strict=True)), capacity)
        used: Counter[int] = Counter()
        offsets = []
        for number, length in zip(numbers, lengths, strict=True):
            offsets.append(used[number])
            used[number] += length
        shard = table["shard"][0].as_py()
        starts = [piece * capacity for piece in table["piece"].to_pylist()]
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "piece": table["piece"],
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "bin_id": pa.array([f"{shard}-{number}" for number in numbers], pa.string()),
                "bin_offset": pa.array(offsets, pa.int64()),
            }
        )

    packed = tails.groupBy("shard").applyInArrow(
        pack, "doc_id long, piece long, start long, length long, bin_id string, bin_offset long"
    )
    full = (
        rows.where(F.col("size") > capacity)
        .withColumn("row", F.monotonically_increasing_id())
        .select("doc_id", "row", F.explode(F.sequence(F.lit(0).cast("long"), last - 1)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * capacity).alias("start"),
            F.lit(capacity).cast("long").alias("length"),
            F.concat_ws("-", F.lit("full"), "row", "piece").alias("bin_id"),
            F.lit(0).cast("long").alias("bin_offset"),
        )
    )
    return packed.union(full)
