"""Hard negatives against brute force over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from dinerec.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, positive_id int"


def plain_negatives(rows) -> list[tuple]:
    usable = [r for r in rows if None not in r[:3] and None not in r[1] and all(map(math.isfinite, r[1]))]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    width = max(len(r[1]) for r in usable)
    vectors = np.array([[math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1])) for r in usable])
    found = []
    for i in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        order = order[order != i]
        for p in order[labels[order] == labels[i]][:5]:
            others = order[labels[order] != labels[i]]
            fits = others[(80 * scores[p] <= 100 * scores[others]) & (scores[others] <= scores[p])][:5]
            found += [(ids[i], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits, 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 1500)] + 0.3 * rng.normal(size=(1500, 8))).astype(np.float32)
    vectors[700:900] = vectors[0]  # many ties
    rows = [(i, vector.tolist(), int(rng.integers(0, 4)), "x", 1) for i, vector in enumerate(vectors)]
    rows[100] = (100, None, 1, "x", 1)
    rows[200] = (200, rows[200][1], None, "x", 1)
    rows[301] = (301, [1.0, None] + [0.0] * 6, 1, "x", 1)
    rows[302] = (302, [float("nan")] * 8, 1, "x", 1)
    rows[303] = (303, [float("inf")] * 8, 1, "x", 1)
    rows[304] = (304, [2.0, 1.0], 1, "x", 1)
    rows[400] = (400, [0.0] * 8, 1, "x", 1)
    rows.append((None, rows[5][1], 2, "x", 1))
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain_negatives(rows)
    assert sorted(map(tuple, found)) == expected
    assert len(expected) > 200


def test_cells_come_in_order_of_proven_bounds():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * np.concatenate([rng.normal(c, 0.05, size=(200, 6)) for c in range(-4, 5)]))
    ids = np.arange(len(vectors))
    codebooks = [hard_negatives.fit_codebook(part) for part in (vectors[:, :3], vectors[:, 3:])]
    index = hard_negatives.MultiIndex(vectors, ids, ids, ids % 2, codebooks)
    cells = list(index.cells(vectors[3]))
    assert [bound for bound, *_ in cells] == sorted((bound for bound, *_ in cells), reverse=True)
    assert sum(last - first for _, first, last in cells) == len(vectors)
    assert all((index.vectors[first:last] @ vectors[3]).max() <= bound for bound, first, last in cells)


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).isEmpty()
