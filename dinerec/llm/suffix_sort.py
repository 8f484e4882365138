"""Blockwise suffix sorting with a difference cover.

The suffixes are sorted one bucket of first bytes at a time, by their first
``PERIOD`` bytes.  Longer ties are settled by the ranks of a small sample of
suffixes computed beforehand: for any two positions the difference cover names a
common shift, below ``PERIOD``, at which both are in the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A perfect difference set: every number from 1 to PERIOD - 1 is one difference of two members.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
# Suffixes sorted at once, unless more of them share their first two bytes.
BUCKET_ROWS = 1 << 20


def _common_shifts() -> np.ndarray:
    """``[a, b]``: the shift that takes positions congruent to ``a`` and ``b`` both into the cover."""
    shifts = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            shifts[a, b] = next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
    return shifts


_SHIFTS = _common_shifts()


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number each; ``data`` is not copied."""
    return np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))


def _dense(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by ``keys``, most significant first, and each row's dense rank."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


def _first_bytes(words: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    """The first ``PERIOD`` bytes of every suffix as numbers that sort like them."""
    return [words[positions + at].byteswap() for at in (0, 8, 16, PERIOD - 8)]


def cover_ranks(words: np.ndarray, longest: int) -> np.ndarray:
    """Ranks of the sampled suffixes by their first ``longest`` bytes or more, 0 elsewhere.

    Sampled positions stay sampled when moved by ``PERIOD``, so ranks double their
    depth by pairing each with the one that follows.
    """
    size = len(words) - PERIOD
    positions = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    _, found = _dense(_first_bytes(words, positions))
    ranks = np.zeros(size, np.int32)
    ranks[positions] = found + 1
    depth = PERIOD
    while depth < longest:
        following = positions + depth
        inside = following < size
        after = np.where(inside, ranks[np.where(inside, following, 0)], 0)
        _, found = _dense([ranks[positions], after])
        ranks[positions] = found + 1
        depth *= 2
    return ranks


def _settle_ties(order: np.ndarray, groups: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes inside groups of equal first bytes, all groups at once.

    Each round compares every suffix with its group's middle one by cover ranks
    and splits the group into smaller, equal and greater.
    """
    order = order.copy()
    active = np.arange(len(order))
    while active.size:
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(starts, len(groups)))
        keep = np.repeat(sizes > 1, sizes)
        active, groups = active[keep], groups[keep]
        starts, sizes = np.cumsum(np.append(0, sizes[sizes > 1]))[:-1], sizes[sizes > 1]
        if not active.size:
            break
        rows = order[active]
        pivots = np.repeat(rows[starts + sizes // 2], sizes)
        shifts = _SHIFTS[rows % PERIOD, pivots % PERIOD]
        side = np.sign(ranks[rows + shifts] - ranks[pivots + shifts]) + 1
        split = np.repeat(np.arange(len(starts)), sizes) * 3 + side
        moved = np.argsort(split, kind="stable")
        order[active] = rows[moved]
        groups, side = split[moved], side[moved]
        open_ = side != 1
        active, groups = active[open_], groups[open_]
    return order


def sorted_suffixes(data: np.ndarray, positions: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """The suffixes of ``data`` at ``positions`` in order, one bucket at a time.

    The order is right for the first ``longest`` bytes; ``data`` must go on for
    ``longest`` bytes and another two ``PERIOD`` after every position.
    """
    words = words_at(data)
    ranks = cover_ranks(words, longest)
    leading = data[positions].astype(np.int64) << 8 | data[positions + 1]
    counts = np.cumsum(np.bincount(leading, minlength=1 << 16))
    by_leading = np.argsort(leading, kind="stable")
    start = 0
    while start < len(positions):
        # As many whole two-byte buckets as fit, at least one.
        last = max(np.searchsorted(counts, start + BUCKET_ROWS, side="right") - 1, np.searchsorted(counts, start, side="right"))
        bucket = positions[by_leading[start : counts[last]]]
        start = counts[last]
        order, groups = _dense(_first_bytes(words, bucket))
        yield _settle_ties(bucket[order], groups[order], ranks)


def repeated_strings(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Those of ``positions`` whose next ``length`` bytes also start at another of them."""
    words = words_at(data)
    found = []
    for ordered in sorted_suffixes(data, positions, length):
        same = np.arange(len(ordered) - 1)
        for at in (*range(0, length - 8, 8), length - 8):
            same = same[words[ordered[same] + at] == words[ordered[same + 1] + at]]
        found.append(ordered[np.union1d(same, same + 1)])
    return np.sort(np.concatenate(found)) if found else positions[:0]
