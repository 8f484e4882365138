"""Quality, language, licences and packing over small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dinerec.llm import language, licenses, packing, quality

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, n_words int, piece string"


def frame(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, True, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_measures_match_plain_definitions(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "é", "#", "|", "\n", " c\n", "\x1f", "\x85", " ", "a b c d e "]) for _ in range(rng.randrange(90))) for _ in range(150)]
    found = {r.doc_id: tuple(r)[1:6] for r in quality.judge_quality(frame(spark, texts)).collect()}
    assert found == {i: plain_measures(text) for i, text in enumerate(texts)}


def test_thresholds_follow_the_group(spark):
    # Made-up tables of symbols are normal in one source and outliers in the other.
    rng = random.Random(2)
    prose = lambda: " ".join(f"word{rng.randrange(9999)}" for _ in range(40))
    symbols = lambda: " ".join(f"word{rng.randrange(9999)}|$$" for _ in range(40))
    rows = [(i, prose(), "en", "news") for i in range(300)] + [(1000 + i, symbols(), "en", "tables") for i in range(300)]
    rows += [(5000, symbols(), "en", "news"), (5001, None, None, None), (5002, prose(), None, None)]
    verdicts = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not verdicts[5000].kept and not verdicts[5000].base_failed
    assert all(verdicts[i].kept for i in [*range(300), *range(1000, 1300), 5002])
    assert verdicts[5001].base_failed and verdicts[5001].n_words == 0


def test_small_sources_have_thresholds_of_their_own(spark):
    # Made-up tables of symbols are the style of one small source under a large language.
    rng = random.Random(3)
    text = lambda end: " ".join(f"word{rng.randrange(9999)}{end}" for _ in range(40))
    rows = [(i, text(""), "en", "news") for i in range(600)] + [(1000 + i, text("|$$"), "en", "tables") for i in range(30)]
    docs = spark.createDataFrame([*rows, (5000, text("|$$"), "en", "news")], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality.judge_quality(docs).where("NOT kept").collect()] == [5000]


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = language.in_held_out_fold("doc_id")
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_language(docs.where(held_out), model).join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert len(found) > 20 and sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = frame(spark, [None, "", "123 !?", "the"])
    assert [r.lang_pred for r in language.identify_language(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    nothing = language.fit_language_model(docs.limit(0))
    assert language.identify_language(odd, nothing).where("lang_pred != 'und'").count() == 0


def test_rare_languages_are_learned_in_full(spark):
    # Made-up languages: four large ones, and a small one whose words hardly repeat.
    rng = random.Random(6)
    text = lambda letters, size: " ".join("".join(rng.choice(letters) for _ in range(size)) for _ in range(40))
    rows = [(text(letters, 4), lang) for lang, letters in zip("abcd", ("aeou", "bdfg", "klmn", "prst"), strict=True) for _ in range(300)]
    rows += [(text("vwxyzi", 9), "rare") for _ in range(80)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    held_out = language.in_held_out_fold("doc_id")
    model = language.fit_language_model(docs.where(~held_out), sample_docs=100)
    assert model.languages == ("a", "b", "c", "d", "rare")
    found = docs.where(held_out).select("lang", language.language_of("text", model)["lang_pred"].alias("found")).collect()
    assert all(r.lang == r.found for r in found) and any(r.lang == "rare" for r in found)


def test_rows_without_ids_spread_over_shards(spark):
    docs = spark.range(9000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"), F.lit(None).cast("string").alias("source"))
    shards = packing.pack_documents(docs).groupBy(F.substring_index("bin_id", "-", 1)).count().collect()
    assert len(shards) == 3 and all(row["count"] > 2500 for row in shards)


def test_license_notices(spark):
    texts = [
        "Some prose.\n\nReleased under the MIT license",
        "licensed under cc by-nc 4.0!\nThis work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public\nLicense"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.\n\nMore.",
        "the license of the bar was released",
        None,
        "",
    ]
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, notice string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(frame(spark, texts), templates).collect()}
    assert found == {0: ["MIT"], 1: ["CC-BY-NC-4.0", "GPL-3.0"], 2: ["GPL-3.0"]}
    assert licenses.find_licenses(frame(spark, texts), templates.limit(0)).count() == 0


def test_standard_headers_name_their_own_license(spark):
    free = "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    terms = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice, this\nlist of conditions and the following disclaimer.\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the following disclaimer in the documentation\nand/or other materials provided with the distribution.\n"
    )
    names = "3. Neither the name of the University nor the names of its contributors\nmay be used to endorse or promote products derived from this software\nwithout specific prior written permission.\n"
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE\nIMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE\nDISCLAIMED.'
    headers = [
        ("GPL-2.0", free.format("program", ";", "General Public", ";", "2")),
        ("GPL-3.0", free.format("program", ":", "General Public", ",", "3")),
        ("LGPL-2.1", free.format("library", ";", "Lesser General Public", ";", "2.1")),
        ("LGPL-3.0", free.format("program", ":", "Lesser General Public", ",", "3")),
        ("AGPL-3.0", free.format("program", ":", "Affero General Public", ",", "3")),
        ("BSD-2-Clause", terms + disclaimer),
        ("BSD-3-Clause", terms + names + disclaimer),
        ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        (
            "ISC",
            "Copyright (c) 2020, Example\n\nPermission to use, copy, modify, and distribute this software for any\npurpose with or without"
            " fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        ),
        ("Unlicense", "// This is free and unencumbered software released into the public domain.\n//\n// More."),
        ("BSL-1.0", "//          Distributed under the Boost Software License, Version 1.0.\n//    (See accompanying file LICENSE_1_0.txt)"),
        (
            "Zlib",
            "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and"
            " redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin of this software must not be misrepresented",
        ),
        (
            "EPL-2.0",
            " * This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n"
            " * which is available at https://www.eclipse.org/legal/epl-2.0/",
        ),
        (
            "EPL-1.0",
            " * All rights reserved. This program and the accompanying materials\n * are made available under the terms of the Eclipse Public"
            " License v1.0\n * which accompanies this distribution, and is available at\n * http://www.eclipse.org/legal/epl-v10.html",
        ),
    ]
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, notice string")
    found = licenses.find_licenses(frame(spark, [text for _, text in headers]), templates).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in found} == {i: [name] for i, (name, _) in enumerate(headers)}


def test_notices_within_other_words(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    texts = [
        "Copyright 2021 Example Authors. Released under the MIT License. See the file LICENSE for details.",
        f"The tools in this folder were written for a workshop on maps and are still in use there. {notice}",
        f"{'many words come before ' * 300}{notice} {'and more follow ' * 300} licensed under CC BY-SA 4.0 {'and end ' * 50}",
    ]
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, notice string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(frame(spark, texts), templates).collect()}
    assert found == {0: ["MIT"], 1: ["GPL-3.0"], 2: ["CC-BY-SA-4.0", "GPL-3.0"]}


def plain_best_fit(pieces, capacity):
    bins, chosen = [], [None] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[i]
        fits = [
            (capacity - sum(pieces[j][0] for j in members), number)
            for number, members in enumerate(bins)
            if capacity - sum(pieces[j][0] for j in members) >= length
            and not any((source is not None and pieces[j][1] == source) or (cluster is not None and pieces[j][2] == cluster) for j in members)
        ]
        number = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append([])
        bins[number].append(i)
        chosen[i] = number
    return chosen


def test_best_fit_is_the_tightest_compatible_bin():
    rng = random.Random(4)
    for _ in range(30):
        pieces = [(rng.randrange(1, 60), rng.choice([None, "a", "b", "c", "d"]), rng.choice([None, *range(12)])) for _ in range(70)]
        assert packing.best_fit(pieces, 60) == plain_best_fit(pieces, 60)


def test_packing_covers_every_byte_without_conflicts(spark):
    texts = ["é" * 70, "a" * 100, "b" * 101, "c" * 350, "", None, "short", "short", *(f"{i} " * 9 for i in range(60))]
    rows = [(i, t, "en", f"s{i % 7}", True, 1, "x") for i, t in enumerate(texts)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=100).collect()
    parts: dict[int, list[tuple[int, int]]] = {}
    bins: dict[str, list] = {}
    for r in packed:
        parts.setdefault(r.doc_id, []).append((r.start, r.length))
        bins.setdefault(r.bin_id, []).append(r)
    for i, text in enumerate(texts):
        ends = [0]
        for start, length in sorted(parts[i]):
            assert start == ends[-1]
            ends.append(start + length)
        assert ends[-1] == len((text or "").encode())
    for members in bins.values():
        assert sum(r.length for r in members) <= 100
        assert len({r.doc_id % 7 for r in members}) == len(members)
        assert len({texts[r.doc_id] for r in members}) == len(members)
        ends = 0
        for r in sorted(members, key=lambda r: (r.bin_offset, r.length)):
            assert r.bin_offset == ends
            ends += r.length


@pytest.mark.parametrize("operator", [quality.judge_quality, packing.pack_documents])
def test_empty_table(spark, operator):
    assert operator(frame(spark, ["x"]).limit(0)).count() == 0
