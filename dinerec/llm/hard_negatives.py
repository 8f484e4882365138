"""Hard negatives for contrastive training, searched exactly in an inverted multi-index.

Vectors are halved and each half is assigned to its nearest entry of a small codebook;
a pair of entries forms a cell.  The score of a vector is at most the sum of two half
scores, each bounded by the entry's own score plus its radius.  A heap yields the
cells in order of that bound, so a search ends as soon as no cell left can change it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerec.session import stored

# Factor that turns components into whole numbers, so that scores are exact and ties are real.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive's score, and at most as much as the positive.
LEAST_PERCENT = 80

# Entries of each codebook, for cells of a few hundred vectors, and the vectors it is fitted on; every vector is indexed.
CODEBOOK = 6
CODEBOOK_SAMPLE = 8192
# Vectors of one index, and anchors searched in it by one task.
SHARD_VECTORS = 1 << 14
BLOCK_ANCHORS = 1 << 14


def fit_codebook(sample: np.ndarray, entries: int = CODEBOOK, passes: int = 8) -> np.ndarray:
    """Centres of ``sample``'s rows by k-means, started from evenly spaced rows."""
    centres = sample[np.linspace(0, len(sample) - 1, min(entries, len(sample))).astype(int)].copy()
    for _ in range(passes):
        nearest = _nearest(sample, centres)
        for i in range(len(centres)):
            if (mine := nearest == i).any():
                centres[i] = sample[mine].mean(axis=0)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


class MultiIndex:
    """Vectors with ids and labels, stored by cell."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, codebooks: list[np.ndarray]) -> None:
        half = codebooks[0].shape[1]
        codes = [_nearest(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), codebooks, strict=True)]
        cells = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cells))
        self.vectors, self.rows, self.ids, self.labels = vectors[order], rows[order], ids[order], labels[order]
        self.edges = np.searchsorted(cells[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()
        self.half, self.codebooks = half, codebooks
        self.radii = []
        for part, book, code in zip((vectors[:, :half], vectors[:, half:]), codebooks, codes, strict=True):
            radii = np.full(len(book), -np.inf)  # an entry without vectors bounds nothing
            np.maximum.at(radii, code, np.linalg.norm(part - book[code], axis=1))
            self.radii.append(radii)

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """``(bound, first, last)`` of every cell, the greatest bound on its scores first."""
        halves = []
        for part, book, radii in zip((anchor[: self.half], anchor[self.half :]), self.codebooks, self.radii, strict=True):
            bounds = book @ part + np.linalg.norm(part) * np.where(np.isfinite(radii), radii, 0)
            used = np.flatnonzero(np.isfinite(radii))
            used = used[np.argsort(-bounds[used], kind="stable")]
            halves.append((used.tolist(), bounds[used].tolist()))
        (left, left_bounds), (right, right_bounds) = halves
        heap = [(-left_bounds[0] - right_bounds[0], 0, 0)] if left else []
        width = len(self.codebooks[1])
        while heap:
            bound, i, j = heappop(heap)
            cell = left[i] * width + right[j]
            if self.edges[cell] < self.edges[cell + 1]:
                # Room for rounding; scores are whole numbers.
                yield -bound + abs(bound) * 1e-9 + 0.5, self.edges[cell], self.edges[cell + 1]
            if j + 1 < len(right):
                heappush(heap, (-left_bounds[i] - right_bounds[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left_bounds[i + 1] - right_bounds[0], i + 1, 0))

    def search(self, anchor: np.ndarray, row: int, label: int, same: bool, windows: list[tuple[float, float]], k: int) -> list[list[tuple[float, int]]]:
        """The ``k`` best ``(score, id)`` within each ``[least, greatest]`` window of scores.

        Only rows of the ``same`` or of another label count, never the anchor's own.
        A window is certain once every cell left is bounded below its ``k``-th score.
        """
        best: list[list[tuple[float, int]]] = [[] for _ in windows]
        least = [low for low, _ in windows]
        open_ = [i for i, (low, high) in enumerate(windows) if low <= high]
        for bound, first, last in self.cells(anchor):
            open_ = [i for i in open_ if bound >= least[i]]
            if not open_:
                break
            scores = self.vectors[first:last] @ anchor
            fits = (scores >= min(least[i] for i in open_)) & ((self.labels[first:last] == label) == same)
            found = np.flatnonzero(fits & (self.rows[first:last] != row))
            if not found.size:
                continue
            scores, ids = scores[found], self.ids[first:last][found]
            for i in open_:
                inside = np.flatnonzero((scores >= least[i]) & (scores <= windows[i][1]))
                if inside.size:
                    if inside.size > k:
                        inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    best[i] += zip(scores[inside].tolist(), ids[inside].tolist(), strict=True)
                    best[i] = sorted(best[i], key=lambda pair: (-pair[0], pair[1]))[:k]
                    if len(best[i]) == k:
                        least[i] = best[i][-1][0]
        return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _search_shards(vectors: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], width: int, shards: int, same: bool, k: int) -> DataFrame:
    """The best rows of every shard for each anchor and window: ``(row, window, score, found_id)``.

    ``anchors`` has ``least`` and ``greatest``, the windows' limits as arrays.
    """

    def search(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float, int]] = []
        if indexed.num_rows and asked.num_rows:
            numbers = (indexed[name].to_numpy() for name in ("row", "vec_id", "label"))
            index = MultiIndex(_matrix(indexed["vector"], width), *numbers, codebooks)
            limits = zip(asked["least"].to_pylist(), asked["greatest"].to_pylist(), strict=True)
            rows = zip(_matrix(asked["vector"], width), asked["row"].to_pylist(), asked["label"].to_pylist(), limits, strict=True)
            for vector, row, label, (least, greatest) in rows:
                best = index.search(vector, row, label, same, list(zip(least, greatest, strict=True)), k)
                found += ((row, i, score, id_) for i, pairs in enumerate(best) for score, id_ in pairs)
        names = [("row", pa.int64()), ("window", pa.int32()), ("score", pa.float64()), ("found_id", pa.int64())]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, names, strict=True)], [name for name, _ in names])

    # Anchors are rows of the same table; new aliases tell their columns from the vectors'.
    anchors = anchors.select(*(F.col(name).alias(name) for name in anchors.columns))
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    return (
        vectors.withColumn("shard", dealt(shards))
        .withColumn("block", every(blocks))
        .groupBy("shard", "block")
        .cogroup(anchors.withColumn("block", dealt(blocks)).withColumn("shard", every(shards)).groupBy("shard", "block"))
        .applyInArrow(search, "row long, window int, score double, found_id long")
    )


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each window over all shards, ranked from 1."""
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = 100, scale: int = SCALE, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels that do not beat the positive.

    Reads ``vec_id``, ``embedding`` and ``label``.  Anchors are the rows whose ``vec_id``
    is divisible by ``anchor_every``; their positives are the ``POSITIVES`` best rows of
    the same label.  Negatives are the ``NEGATIVES`` best rows of other labels whose score
    is between ``least_percent`` % and 100 % of the positive's.  Scores are inner products
    of components multiplied by ``scale`` and rounded down.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Every anchor is searched in every shard of the vectors, and the shards' best merged, so the
    result is exact however the codebooks turn out.

    * Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    * Ties go to the smaller id; copies of a row under other ids, or repeated rows, count as other rows.
    * Vectors shorter than the longest one are filled with zeros.
    * A positive without negatives gives no rows; so does an empty table.  Further columns are ignored.
    """
    spark = embeddings.sparkSession
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vectors = stored(
        embeddings.where(usable & finite).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), rounded.alias("vector")
        ),
        "vectors",
    )
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64("row")).select("vector").limit(CODEBOOK_SAMPLE).collect()]).reshape(-1, width)
    sample = sample if len(sample) else np.zeros((1, width))
    codebooks = [fit_codebook(part) for part in (sample[:, : width // 2], sample[:, width // 2 :])]
    shards = -(-n_vectors // SHARD_VECTORS) or 1

    anchors = vectors.where(F.col("vec_id") % anchor_every == 0)
    anywhere = anchors.withColumn("least", F.array(F.lit(float("-inf")))).withColumn("greatest", F.array(F.lit(float("inf"))))
    positives = stored(
        _best(_search_shards(vectors, anywhere, codebooks, width, shards, True, POSITIVES), POSITIVES)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "score", "found_id"))).alias("positives")),
        "positives",
    )
    # The least whole score that is high enough; a negative positive score leaves an empty window.
    least = F.transform("positives.score", lambda s: F.ceil(s * least_percent / 100).cast("double"))
    windows = anchors.join(positives, "row").withColumn("least", least).withColumn("greatest", F.col("positives.score")).drop("positives")
    negatives = _best(_search_shards(vectors, windows, codebooks, width, shards, False, NEGATIVES), NEGATIVES)
    named = anchors.select("row", F.col("vec_id").alias("anchor_id")).join(positives, "row")
    return (
        negatives.join(named, "row")
        .withColumn("positive", F.get("positives", F.col("window")))
        .select(
            "anchor_id",
            F.col("positive.found_id").alias("positive_id"),
            "rank",
            F.col("found_id").alias("negative_id"),
            F.col("positive.score").cast("long").alias("positive_score"),
            F.col("score").cast("long").alias("negative_score"),
        )
    )
