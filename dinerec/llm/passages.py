"""Removal of passages that occur more than once in a corpus, by suffix sorting.

Every string of a given length that starts at two places is removed at both.  The
corpus is too large for one suffix array, so suffixes are dealt to shards by their
own content and each shard is sorted by itself (``suffix_sort``).  Two steps keep
the shards small without missing a string:

1. Each string is assigned to an anchor, the position with the least hash inside it.
   Equal strings have equal anchors, so strings whose surroundings of the anchor
   occur only once in the corpus are settled by comparing hashes.
2. Neighbouring strings form one region.  A region that is repeated as a whole is
   settled too, and only one copy of it is sorted, however often it occurs.

Texts travel in compressed blocks of many documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.llm.suffix_sort import PERIOD, repeated_strings, words_at
from dinerec.session import stored

LENGTH = 200
# Text bytes of a block; a longer document is a block of its own.
BLOCK_BYTES = 4 << 20
# Expected text bytes whose regions are compared in one task, and text bytes sorted in one shard.
BUCKET_TEXT = 32 << 20
SHARD_TEXT = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_TOO = np.uint64(0xC2B2AE3D27D4EB4F)
# The low bits of an anchor's hash give way to its position.
_POSITION_BITS = np.uint64(31)

# What a block learns about a region: it has a copy elsewhere; its text must be sorted.
COPIED, SORTED = 1, 2


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _ODD) ^ (right + _ODD_TOO)
    mixed *= _ODD_TOO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _anchor_bytes(length: int) -> int:
    """The largest power of two that is at most half of ``length``."""
    return 1 << (length // 2).bit_length() - 1


def _digest(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, longest: int, gram: int) -> np.ndarray:
    """Hash of ``sizes`` bytes from each start, out of overlapping hashes of ``gram`` bytes."""
    pieces = -(-longest // gram)
    digest = sizes.astype(np.uint64)
    for i in range(pieces):
        digest = _mix(digest, hashes[starts + (sizes - gram) * i // max(pieces - 1, 1)])
    return digest


def regions(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all ``length``-byte strings of a block's documents into regions.

    Returns each region's first start, number of starts, key and digest.  Strings
    that are equal lie in regions of equal key; the digest covers the whole region.
    """
    gram = _anchor_bytes(length)
    window = length - gram + 1
    bounds = np.concatenate([[0], ends])
    n_starts = np.maximum(np.diff(bounds) - length + 1, 0)
    starts = np.repeat(bounds[:-1] - np.append(0, np.cumsum(n_starts)[:-1]), n_starts) + np.arange(n_starts.sum())
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    words = words_at(data)
    hashes, size = _mix(words, words >> np.uint64(32)), 8
    while size < gram:
        hashes = _mix(hashes[:-size], hashes[size:])
        size *= 2
    # Least hash of every string, with its first position in the low bits.
    least = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered * 2 <= window:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < window:
        least = np.minimum(least[: len(least) - window + covered], least[window - covered :])
    anchors = (least[starts] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    # Strings of one anchor are cut by their distance from it, so that a key can cover most of each.
    steps = (anchors - starts) // gram
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (steps[1:] != steps[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    shared = anchors[first] - steps[first] * gram
    sizes = np.full(len(first), length - gram + 1)
    keys = _mix(_digest(hashes, shared, sizes, length - gram + 1, gram), steps[first].astype(np.uint64))
    wholes = _digest(hashes, starts[first], counts + length - 1, length + gram - 1, gram)
    return starts[first], counts, keys, wholes


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many documents each: ids, ends of their texts, and the texts as one compressed string."""
    ids: list[int | None] = []
    texts: list[bytes] = []
    held = 0

    def block() -> pa.RecordBatch:
        data = b"".join(texts)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        packed = pa.compress(data, "zstd", asbytes=True)
        return pa.RecordBatch.from_pylist([{"doc_ids": ids, "ends": ends, "size": len(data), "data": packed}], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_ids", longs), ("ends", longs), ("size", pa.int64()), ("data", pa.binary())])
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            text = text.as_py() or b""
            if texts and held + len(text) > BLOCK_BYTES:
                yield block()
                ids, texts, held = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            held += len(text)
    if texts:
        yield block()


def _unpack(row: dict[str, object]) -> tuple[np.ndarray, np.ndarray]:
    """A block's text, with room for reading eight bytes anywhere, and the ends of its documents."""
    data = np.zeros(row["size"] + 8, np.uint8)
    if row["size"]:
        data[:-8] = np.frombuffer(pa.decompress(row["data"], row["size"], "zstd"), np.uint8)
    return data, np.array(row["ends"], np.int64)


def _distinct_regions(keys: np.ndarray, wholes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of regions by key and digest, where each distinct one starts, and how often it occurs."""
    order = np.lexsort((wholes, keys))
    keys, wholes = keys[order], wholes[order]
    starts = np.flatnonzero(np.append(len(keys) > 0, (keys[1:] != keys[:-1]) | (wholes[1:] != wholes[:-1])))
    return order, starts, np.diff(np.append(starts, len(keys)))


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of sorted ``keys`` begins; buckets are equal ranges of the key."""
    width = (1 << 64) // buckets + 1
    return np.searchsorted(keys, np.array([i * width for i in range(buckets)], np.uint64))


def _announce(length: int, buckets: int):
    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send every block's distinct regions to the buckets of their keys."""
        for batch in batches:
            for row in batch.to_pylist():
                _, _, keys, wholes = regions(*_unpack(row), length)
                order, starts, counts = _distinct_regions(keys, wholes)
                keys, wholes = keys[order][starts], wholes[order][starts]
                edges = np.append(_bucket_edges(keys, buckets), len(keys))
                sent = [i for i in range(buckets) if edges[i] < edges[i + 1]]
                cut = lambda values: pa.array([values[edges[i] : edges[i + 1]].tobytes() for i in sent], pa.binary())
                yield pa.record_batch(
                    [pa.array(sent, pa.int32()), pa.array([row["block"]] * len(sent), pa.int64()), cut(keys), cut(wholes), cut(counts > 1)],
                    ["bucket", "block", "keys", "wholes", "repeated"],
                )

    return announce


def _compare(table: pa.Table) -> pa.Table:
    """Tell the blocks which of their regions have copies and which must be sorted."""
    table = table.sort_by("block")
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    keys, wholes, repeated = joined("keys", np.uint64), joined("wholes", np.uint64), joined("repeated", bool)
    order, starts, counts = _distinct_regions(keys, wholes)
    copied = (counts > 1) | np.logical_or.reduceat(repeated[order], starts)
    first_keys = keys[order][starts]
    same = first_keys[1:] == first_keys[:-1]
    contested = np.append(same, False) | np.append(False, same)
    states = np.empty(len(keys), np.uint8)
    states[order] = np.repeat(copied * COPIED, counts)
    states[order[starts]] |= (contested * SORTED).astype(np.uint8)  # one copy is enough
    ends = np.cumsum([len(part) // 8 for part in table["keys"].to_pylist()])
    parts = [part.tobytes() for part in np.split(states, ends[:-1])]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "states": pa.array(parts, pa.binary())})


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted, overlapping or touching ``[first, last)`` spans."""
    if not len(first):
        return first, last
    new = np.append(True, first[1:] > np.maximum.accumulate(last)[:-1])
    return first[new], np.maximum.reduceat(last, np.flatnonzero(new))


def _settle(length: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's spans of copied regions, and the regions to be sorted with their texts."""
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = _unpack(row)
                firsts, counts, keys, wholes = regions(data, ends, length)
                order, starts, repeats = _distinct_regions(keys, wholes)
                heard = sorted(row["heard"] or [], key=lambda message: message["bucket"])
                states = np.frombuffer(b"".join(message["states"] for message in heard), np.uint8)
                copied = np.zeros(len(keys), bool)
                copied[order] = np.repeat(states & COPIED > 0, repeats)
                from_, to = _spans(firsts[copied], firsts[copied] + counts[copied])
                chosen = order[starts[states & SORTED > 0]]
                texts = [data[i : i + n + length - 1].tobytes() for i, n in zip(firsts[chosen].tolist(), counts[chosen].tolist(), strict=True)]
                n_rows = len(from_) + len(chosen)
                yield pa.record_batch(
                    [
                        pa.array(np.full(n_rows, row["block"])),
                        pa.array(np.concatenate([from_, firsts[chosen]])),
                        pa.array(np.concatenate([to - from_, counts[chosen]])),
                        pa.array(np.concatenate([np.zeros(len(from_), np.int64), keys[chosen].view(np.int64)])),
                        pa.array([None] * len(from_) + texts, pa.binary()),
                    ],
                    ["block", "start", "n_starts", "key", "text"],
                )

    return settle


def _sort_shard(length: int):
    def sort(table: pa.Table) -> pa.Table:
        """The starts of repeated strings among a shard's regions, as spans."""
        table = table.combine_chunks()
        texts = table["text"].to_pylist()
        gap = bytes(PERIOD)
        data = np.frombuffer(gap.join(texts) + bytes(length + 3 * PERIOD), np.uint8)
        counts = table["n_starts"].to_numpy()
        sizes = counts + length - 1 + PERIOD
        offsets = np.cumsum(sizes) - sizes
        before = np.cumsum(counts) - counts
        positions = np.repeat(offsets - before, counts) + np.arange(counts.sum())
        found = repeated_strings(data, positions, length)
        region = np.searchsorted(offsets, found, side="right") - 1
        new = np.flatnonzero(np.append(len(found) > 0, (found[1:] != found[:-1] + 1) | (region[1:] != region[:-1])))
        region = region[new]
        return pa.table(
            {
                "block": table["block"].to_numpy()[region],
                "start": table["start"].to_numpy()[region] + found[new] - offsets[region],
                "n_starts": np.diff(np.append(new, len(found))),
            }
        )

    return sort


_KEPT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document with the bytes that no repeated string covers."""
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = _unpack(row)
                found = np.array([(s["start"], s["n_starts"]) for s in row["repeated"] or []], np.int64).reshape(-1, 2)
                found = found[np.argsort(found[:, 0], kind="stable")]
                bounds = np.append(0, ends)
                # Strings of different documents may touch, so spans are merged per document.
                owner = np.searchsorted(ends, found[:, 0], side="right")
                edges = np.searchsorted(owner, np.arange(len(ends) + 1))
                rows = []
                for i, doc_id in enumerate(row["doc_ids"]):
                    text = data[bounds[i] : bounds[i + 1]]
                    mine = found[edges[i] : edges[i + 1]]
                    starts = mine[:, 0] - bounds[i]
                    starts, stops = (s.tolist() for s in _spans(starts, starts + mine[:, 1] + length - 1))
                    kept = b"".join(text[a:b].tobytes() for a, b in zip([0, *stops], [*starts, len(text)], strict=True))
                    removed = [{"start": a, "end": b} for a, b in zip(starts, stops, strict=True)]
                    rows.append({"doc_id": doc_id, "n_bytes": len(text), "removed": removed, "kept": kept})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Reads ``doc_id`` and ``text``; texts are compared as UTF-8 bytes, whole, and
    strings never cross documents.  Repeats inside one document count, overlapping
    ones too, and strings are judged on the input, not on what is left.  ``length``
    is at least 16.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``removed`` (the spans removed, which neither overlap nor touch) and ``kept``, the other bytes
    in order, which may cut a character of several bytes.

    * Null and empty texts have no bytes; texts shorter than ``length`` are kept whole.
    * Rows that repeat a document remove each other's text; rows without ``doc_id`` take part.
    * An empty table gives an empty result; further columns are ignored.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    blocks = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_pack_blocks, "doc_ids array<long>, ends array<long>, size long, data binary")
        .withColumn("block", F.monotonically_increasing_id()),
        "text-blocks",
    )
    total = blocks.agg(F.sum("size")).first()[0] or 0
    states = (
        blocks.select("block", "ends", "size", "data")
        .mapInArrow(
            _announce(length, -(-total // BUCKET_TEXT) or 1),
            "bucket int, block long, keys binary, wholes binary, repeated binary",
        )
        .groupBy("bucket")
        .applyInArrow(_compare, "block long, bucket int, states binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "states")).alias("heard"))
    )
    settled = stored(
        blocks.join(states, "block", "left")
        .select("block", "ends", "size", "data", "heard")
        .mapInArrow(_settle(length), "block long, start long, n_starts long, key long, text binary"),
        "passage-regions",
    )
    contested = settled.where("text IS NOT NULL")
    shards = -(-(contested.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_TEXT) or 1
    repeated = (
        contested.groupBy(F.pmod("key", F.lit(shards)).alias("shard"))
        .applyInArrow(_sort_shard(length), "block long, start long, n_starts long")
        .union(settled.where("text IS NULL").select("block", "start", "n_starts"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("start", "n_starts")).alias("repeated"))
    )
    return (
        blocks.join(repeated, "block", "left")
        .select("doc_ids", "ends", "size", "data", "repeated")
        .mapInArrow(_cut(length), _KEPT)
    )
