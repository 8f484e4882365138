"""Exact and near duplicates against brute force over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from dinerec.llm import components, exact_dedup, simhash

SCHEMA = "doc_id long, text string, keep_id string, component_id int"


def corpus(seed: int = 3, rows: int = 240) -> list[tuple]:
    """Made-up texts: variants of a few originals, exact copies, odd ones; extra columns clash with results."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    originals = [[rng.choice(words) for _ in range(rng.choice([3, 40, 200]))] for _ in range(12)]
    texts = [None, None, "", "", " \t", "one", "ONE", "É é"]
    while len(texts) < rows:
        text = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n"]).join(text))
    rng.shuffle(texts)
    return [(i, text, "x", 1) for i, text in enumerate(texts)]


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rows = corpus()
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [plain_fingerprint(text) for _, text, *_ in rows]
    smallest = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a, left in enumerate(prints):
            for b, right in enumerate(prints):
                if (left ^ right).bit_count() <= 4 and smallest[b] < smallest[a]:
                    smallest[a] = smallest[b]
                    changed = True
    assert [found[i].fingerprint for i in range(len(rows))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(rows))] == smallest
    assert len(set(smallest)) < len(set(prints)) < len(rows)


def test_tiles_find_every_near_pair():
    rng = np.random.default_rng(5)
    left = rng.integers(0, 1 << 63, 1500, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 900), np.uint64), axis=0)
    right = np.concatenate([left[:900] ^ flips, rng.integers(0, 1 << 63, 400, np.uint64)])
    found = {(int(a), int(b)) for i, j in simhash.link_tiles(left, right, 4) for a, b in zip(i, j, strict=True)}
    near = np.argwhere(np.bitwise_count(left[:, None] ^ right[None, :]) <= 4)
    assert found == {(int(a), int(b)) for a, b in near}


def test_repeated_rows_and_missing_ids_keep_their_place(spark):
    rows = [(5, "a b c d e", "", 0), (5, "a b c d e", "", 0), (None, "a b c d e", "", 0), (None, "lone text here now", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    near = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert near == [(5, 5), (5, 5), (None, 5), (None, None)]
    exact = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.group_size, r.kept) for r in exact) == [(1, True), (3, False), (3, False), (3, True)]


def test_one_id_with_two_texts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)

    def grouped(prints):
        rows = spark.createDataFrame(prints, "doc_id long, fingerprint long")
        return sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()), key=str)

    # Made-up fingerprints: the texts of id 7 are far apart and each has near neighbours of its own.
    apart = [(3, 0xFFFF), (7, 0x1FFFF), (7, 0xFFFF << 32), (9, 0x1FFFF << 32), (None, 0x7FFF << 48)]
    assert grouped(apart) == [(3, 3), (7, 3), (7, 7), (9, 7), (None, None)]
    assert grouped([(5, 0b1), (5, 0b11), (6, 0b111)]) == [(5, 5), (5, 5), (6, 5)]


@pytest.mark.parametrize("operator", [simhash.near_duplicates, exact_dedup.exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_and_stars_become_components(spark):
    chain = [(i + 1, i) for i in range(100, 140)]
    star = [(i, 7) for i in range(8, 60)]
    links = spark.createDataFrame(chain + star + star[:5] + [(59, 8)], "node long, root long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)}


def test_exact_duplicates_spread_over_partitions(spark):
    rows = corpus(rows=200) + [(1000 + i, "the same text", "x", 1) for i in range(900)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(rows)
