"""Periodic runs of words, such as a sentence repeated over and over.

A run with period q is a pair of equal, maximal word strings q words apart that
overlap.  The bottom-up LCP-interval tree of a text's suffix array lists such pairs:
two suffixes from different children of an interval differ to the right, and two
with different words before them differ to the left, so a pair found this way
needs no extension.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
# Words whose suffixes are sorted together, unless one text has more.
SORTED_WORDS = 1 << 18

# Suffixes of an interval: their positions in order, all together and by the word before them.
_Interval = tuple[list[int], dict[int, list[int]]]


def _suffix_array(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of ``words``, each ending at its own ``ends``, and common lengths of neighbours.

    Prefix ranks are doubled until all differ; kept, they also give the common lengths.
    """
    size = len(words)
    at = np.arange(size)
    levels = [words]
    while True:
        ranks, step = levels[-1].astype(np.int64), 1 << (len(levels) - 1)
        after = np.where(at + step < ends, ranks[np.minimum(at + step, size - 1)] + 1, 0)
        keys = ranks * (max(ranks.max(), size) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.append(False, np.diff(keys[order]) != 0)
        ranks = np.empty(size, np.int32)
        ranks[order] = np.cumsum(new)
        levels.append(ranks)
        if new.sum() == size - 1 or step >= size:
            break
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        inside = (left + common < ends[left]) & (right + common < ends[right])
        i, j = np.minimum(left + common, size - 1), np.minimum(right + common, size - 1)
        common += (inside & (ranks[i] == ranks[j])) << level
    return order, common


class _RunFinder:
    """Pairs of maximal equal strings whose distance makes them runs."""

    def __init__(self, before: list[int], min_words: int, min_periods: int) -> None:
        self.before = before
        self.min_words = min_words
        self.min_periods = min_periods
        # The shortest common length that any run can have.
        self.least = min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1))
        self.runs: dict[tuple[int, int], int] = {}

    def merge(self, left: _Interval, right: _Interval, common: int) -> _Interval:
        """Join two children of an interval with ``common`` equal words, noting the runs between them."""
        if len(left[0]) < len(right[0]):
            left, right = right, left
        places, classes = left
        nearest, farthest = max(1, self.min_words - common), common // (self.min_periods - 1)
        if nearest <= farthest:
            for place in right[0]:
                first, last = bisect_left(places, place - farthest), bisect_right(places, place + farthest)
                if first == last:
                    continue
                # Equal strings this close lie one period apart each, all but the first after the same word.
                own = self.before[place]
                for word in {self.before[places[first]], self.before[places[last - 1]]} - {own}:
                    others = classes[word]
                    for other in others[bisect_left(others, place - farthest) : bisect_right(others, place + farthest)]:
                        period = abs(place - other)
                        if period >= nearest:
                            run = (min(place, other), common + period)
                            self.runs[run] = min(period, self.runs.get(run, period))
        for place in right[0]:
            insort(places, place)
        for word, found in right[1].items():
            if word in classes:
                for place in found:
                    insort(classes[word], place)
            else:
                classes[word] = found
        return left

    def scan(self, suffixes: list[int], common: list[int]) -> None:
        """Walk the LCP-interval tree bottom-up; ``common`` belongs to each suffix and the next."""
        waiting: list[tuple[int, _Interval]] = []
        for place, length in zip(suffixes, common, strict=True):
            if length < self.least and not waiting:
                continue
            interval = ([place], {self.before[place]: [place]})
            while waiting and waiting[-1][0] > length:
                shared, earlier = waiting.pop()
                interval = self.merge(earlier, interval, shared)
            if length >= self.least:  # shorter strings cannot be runs
                waiting.append((length, interval))


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run in each text of word numbers, sorted."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sizes.sum():
        return found
    words = np.concatenate(texts)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # Words of different texts are different.
    _, words = np.unique(words.astype(np.int64) + np.repeat(np.arange(len(texts)), sizes) * (words.max() + 1), return_inverse=True)
    suffixes, common = _suffix_array(words, np.repeat(ends, sizes))
    before = np.append(-1, words[:-1])
    before[starts[sizes > 0]] = -1
    finder = _RunFinder(before.tolist(), min_words, min_periods)
    finder.scan(suffixes.tolist(), [*common.tolist(), 0])
    for (start, length), period in sorted(finder.runs.items()):
        text = int(np.searchsorted(ends, start, side="right"))
        found[text].append((start - int(starts[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _may_repeat(words: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """Which texts hold some string of ``window`` words twice, judged by hashes: never too few."""
    texts = np.repeat(np.arange(len(sizes)), sizes)
    if len(words) < window:
        return np.zeros(len(sizes), bool)
    hashes = texts[: len(texts) - window + 1].astype(np.uint64)
    for i in range(window):
        hashes = (hashes ^ words[i : len(words) - window + 1 + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    whole = texts[: len(hashes)] == texts[window - 1 :]
    hashes, texts = hashes[whole], texts[: len(whole)][whole]
    order = np.argsort(hashes)
    twice = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    repeats = np.zeros(len(sizes), bool)
    repeats[texts[twice]] = True
    return repeats


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept).tolist())


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find periodic runs of words in every text and reduce each to its first period.

    Reads ``doc_id`` and ``text``; words are separated by ASCII white space.  A run is
    a stretch of at least ``min_words`` words and ``min_periods`` (3 or more) of its
    smallest period that no neighbouring word extends.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start, then period) and ``collapsed``, the words that no run holds after its first
    period, joined by single spaces.

    * Null, empty and blank texts have no words and no runs, and collapse to an empty text.
    * Runs may overlap; a word goes if any of them repeats it.
    * Repeated rows all appear; an empty table gives an empty result; further columns are ignored.
    """
    if min_periods < 3:
        raise ValueError("a run has at least three periods")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
    window = _RunFinder([], min_words, min_periods).least

    def collapse(ids: list[int | None], texts: list[list[bytes]], numbers: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        candidates = np.flatnonzero(_may_repeat(np.concatenate(numbers), sizes, window)).tolist()
        for i, found in zip(candidates, find_runs([numbers[i] for i in candidates], min_words, min_periods), strict=True):
            runs[i] = found
        return pa.record_batch(
            [
                pa.array(ids, pa.int64()),
                pa.array(sizes),
                pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs], pa.list_(run)),
                pa.array(map(_collapse, texts, runs), pa.binary()).cast(pa.string()),
            ],
            schema=schema,
        )

    def collapse_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held = 0, 0
            texts, numbers = [], []
            ids = batch.column(0).to_pylist()
            number = defaultdict(count().__next__)
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                if held and held + len(words) > SORTED_WORDS:
                    yield collapse(ids[first : first + len(texts)], texts, numbers)
                    first, held = first + len(texts), 0
                    texts, numbers = [], []
                    number = defaultdict(count().__next__)
                texts.append(words)
                numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                held += len(words)
            if texts:
                yield collapse(ids[first:], texts, numbers)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse_texts, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
