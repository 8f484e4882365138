"""Near-duplicate documents by SimHash.

Fingerprints come from hashed word shingles.  Linking is an exact comparison of
all fingerprints, done in tiles: a pair of tiles is compared with exclusive-or
and bit counts, and skipped when its population counts alone prove that every
distance exceeds the radius.  Copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerec.llm.components import connected_components, spread_join
from dinerec.session import materialize

HASH_SEED = 42
# Rows of one comparison tile, and the most fingerprints in one block of tiles.
TILE_ROWS = 256
BLOCK_ROWS = 1 << 17
# Blocks the table is cut into at least, so that the work spreads evenly.
MIN_BLOCKS = 48


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the ASCII-lower-cased words of UTF-8 ``text``; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle_words + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[shingle_words - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.uint64)[0])


def fingerprint_of(text: str, shingle_words: int) -> Column:
    """Fingerprint of the column ``text`` as a signed long; 0 for null and wordless texts."""

    @F.arrow_udf("long")
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes = (fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(hashes, np.uint64, len(texts)).view(np.int64))

    return hash_texts.asNondeterministic()(text)  # so that no plan evaluates it twice


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row's whole text."""
    return docs.select(F.col("doc_id").cast("long"), fingerprint_of("text", shingle_words).alias("fingerprint"))


def as_hex(fingerprint: str) -> Column:
    """The 16 lower-case hex digits of a fingerprint column."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


class _Groups:
    """Union-find over positions, merged in whole arrays; the smallest position is the root."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def roots(self, of: np.ndarray) -> np.ndarray:
        found = self.parent[of]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while left.size:
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def _tiles(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``values`` by the population counts of their quarters, and each tile's least and greatest counts."""
    counts = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort(counts.T)
    edges = np.arange(0, len(values), TILE_ROWS)
    ordered = counts[order]
    return order, np.minimum.reduceat(ordered, edges), np.maximum.reduceat(ordered, edges)


def link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``left`` and ``right`` fingerprints at most ``radius`` bits apart.

    The counts of a fingerprint's four quarters differ in total by at most the
    number of differing bits, so tile pairs whose counts lie further apart are
    skipped without missing a pair.
    """
    left_order, left_low, left_high = _tiles(left)
    right_order, right_low, right_high = _tiles(right)
    left, right = left[left_order], right[right_order]
    for i in range(len(left_low)):
        gaps = np.maximum(np.maximum(left_low[i] - right_high, right_low - left_high[i]), 0)
        tile = left[i * TILE_ROWS : (i + 1) * TILE_ROWS, None]
        for j in np.flatnonzero(gaps.sum(axis=1) <= radius):
            other = right[j * TILE_ROWS : (j + 1) * TILE_ROWS]
            near = np.flatnonzero(np.bitwise_count(tile ^ other) <= radius)
            if near.size:
                rows, columns = np.divmod(near, len(other))
                yield left_order[i * TILE_ROWS + rows], right_order[j * TILE_ROWS + columns]


def _link_blocks(radius: int):
    def link(table: pa.Table) -> pa.Table:
        """Spanning links of one pair of blocks: every node with the smallest node it reaches here."""
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)
        nodes = nodes[order]
        values = table["fingerprint"].to_numpy()[order].view(np.uint64)
        own = table["block"].to_numpy()[order] == table["first"].to_numpy()[order]
        groups = _Groups(len(nodes))
        left = np.flatnonzero(own)
        right = left if own.all() else np.flatnonzero(~own)
        if left.size and right.size:
            for a, b in link_tiles(values[left], values[right], radius):
                groups.merge(left[a], right[b])
        roots = groups.roots(np.arange(len(nodes)))
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table({"node": nodes[linked], "root": nodes[roots[linked]]})

    return link


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(node, root)`` that connect all fingerprints at most ``radius`` bits apart.

    ``nodes`` holds ``(node, fingerprint)`` with distinct fingerprints.  They are
    cut into blocks of one population count each; only blocks whose counts are
    within the radius meet, each pair of blocks in one task of bounded size.  A
    dense group yields a spanning forest per pair of blocks, never all its pairs.
    """
    counted = nodes.withColumn("ones", F.bit_count("fingerprint"))
    histogram = dict(counted.groupBy("ones").count().collect())  # at most 65 rows
    block_rows = min(BLOCK_ROWS, max(1, sum(histogram.values()) // MIN_BLOCKS))
    blocks = [-(-histogram.get(ones, 0) // block_rows) for ones in range(65)]
    first = [sum(blocks[:ones]) for ones in range(66)]
    at = lambda ones: F.element_at(F.array(*map(F.lit, first)), ones + 1)
    ones = F.col("ones")
    paired = (
        counted.withColumn("block", at(ones) + F.pmod(F.xxhash64("fingerprint"), at(ones + 1) - at(ones)).cast("int"))
        .withColumn(
            "other",
            F.explode(F.sequence(at(F.greatest(ones - radius, F.lit(0))), at(F.least(ones + radius, F.lit(64)) + 1) - 1)),
        )
        .select("node", "fingerprint", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    return paired.groupBy("first", "second").applyInArrow(_link_blocks(radius), "node long, root long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``fingerprint`` (16 hex digits), ``component_id``, the smallest ``doc_id``
    reachable, the row's own included, and ``kept``, true for the row of that id.

    * Null, empty and wordless texts have fingerprint zero and are linked like any other.
    * Texts shorter than a shingle are hashed as one shingle.
    * Repeated rows all appear, and rows that share an id but not a text are grouped by their own texts.
    * Rows without ``doc_id`` appear and link groups but never name one; ``component_id`` is null
      where no row of the group has an id.
    * Rows that share the kept row's id and fingerprint are marked ``kept`` like it.
    * An empty table gives an empty result; further columns are ignored.
    """
    hashed = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    components = connected_components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    linked = nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = F.min(F.struct(F.col("smallest").isNull(), "smallest", "fingerprint")).alias("first")
    named = spread_join(linked, linked.groupBy("component").agg(first), "component", by="fingerprint")
    leads = F.col("first.fingerprint") == F.col("fingerprint")
    groups = named.select("fingerprint", F.col("first.smallest").alias("component_id"), leads.alias("leads"))
    return hashed.join(groups, "fingerprint", "left").select(
        "doc_id",
        as_hex("fingerprint").alias("fingerprint"),
        "component_id",
        (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )
