"""Repeated passages and periodic runs against brute force over small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from dinerec.llm import passages, periodic_runs, suffix_sort

# Extra columns named like results must not disturb them.
SCHEMA = "doc_id long, text string, removed string, runs int, n_words string"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1, "x") for i, text in enumerate(texts)], SCHEMA)


def without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    kept = []
    for text in texts:
        covered = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        kept.append(bytes(byte for byte, gone in zip(text, covered, strict=True) if not gone))
    return kept


@pytest.mark.parametrize("length", [16, 50, 200])
def test_repeated_passages_match_brute_force(spark, monkeypatch, length):
    # Small limits, so that passages spread over several blocks, buckets and shards.
    monkeypatch.setattr(passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(passages, "BUCKET_TEXT", 5000)
    monkeypatch.setattr(passages, "SHARD_TEXT", 3000)
    rng = random.Random(length)
    texts: list[str | None] = [None, "", "short", "é" * 2 * length, "ab" * 2 * length]
    for _ in range(60):
        text = "".join(rng.choice("abé "[: rng.randint(2, 4)]) for _ in range(rng.randint(0, 8 * length)))
        earlier = rng.choice(texts) or ""
        start = rng.randint(0, len(earlier))
        texts.append(text + earlier[start : start + rng.randint(length - 3, 3 * length)] + rng.choice("xyz"))
    found = {r.doc_id: r for r in passages.remove_repeated_passages(table(spark, texts).repartition(3), length).collect()}
    raw = [(text or "").encode() for text in texts]
    assert [found[i].kept for i in range(len(texts))] == without_repeats(raw, length)
    for i, text in enumerate(raw):
        spans = [(s.start, s.end) for s in found[i].removed]
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))
        assert found[i].n_bytes == len(text) == len(found[i].kept) + sum(end - start for start, end in spans)


def test_a_passage_shared_by_most_documents_goes_from_each(spark):
    shared = "this made-up notice stands in most of the documents " * 5
    texts = [f"#{i} {shared}" if i % 3 else f"only {i}" for i in range(300)]
    found = {r.doc_id: r.kept for r in passages.remove_repeated_passages(table(spark, texts)).collect()}
    assert [found[i] for i in range(300)] == without_repeats([text.encode() for text in texts], passages.LENGTH)
    assert not any(b"notice" in text for text in found.values())


def test_suffixes_sort_like_strings():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 20):
        data = np.append(rng.integers(97, 97 + letters, 900), np.zeros(200)).astype(np.uint8)
        order = np.concatenate(list(suffix_sort.sorted_suffixes(data, np.arange(800), 90)))
        strings = [data[i : i + 90].tobytes() for i in order]
        assert strings == sorted(strings) and len(set(order.tolist())) == 800


def plain_runs(words: list, min_words: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, min_periods * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n ", "a a a a a", "a a a a a a", "é é\té é\né é"]
    for _ in range(300):
        words: list[str] = []
        while rng.random() < 0.85:
            unit = [rng.choice(["a", "b", "É", "d"][: rng.randint(1, 4)]) for _ in range(rng.randint(1, 6))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 50)]
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(run) for run in found[i].runs] == runs
        assert (found[i].n_words, found[i].collapsed) == (len(words), collapsed(words, runs))


def test_long_texts_of_one_sentence_keep_it_once(spark):
    sentence = " ".join(f"word{i}" for i in range(40))
    texts = [" ".join([sentence] * 3000), "a " * 100_000, " ".join(f"{i} same seven words stand here again" for i in range(15_000))]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(table(spark, texts)).collect()}
    assert [tuple(run) for run in found[0].runs] == [(0, 120_000, 40)]
    assert (found[0].collapsed, found[1].collapsed, found[2].collapsed) == (sentence, "a", texts[2])


def test_empty_tables_stay_empty(spark):
    assert passages.remove_repeated_passages(table(spark, [])).isEmpty()
    assert periodic_runs.collapse_runs(table(spark, [])).isEmpty()
