"""Licence notices in documents, recognised by the Dice coefficient of word bigrams.

Only DataFrame functions: rare bigrams of the templates point to the places of a
text that can hold a notice, and the passages around them are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Least Dice coefficient of a match.
SIMILARITY = 0.8
# What ends a sentence, a line and a paragraph, in the characters between two words.
BREAKS = {"sentences": r"[.!?]\s", "lines": r"\n", "paragraphs": r"\n\s*\n"}


def _gnu_header(work: str, license: str, version: str) -> str:
    """The standard file header of a GNU licence."""
    return (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {license} License"
        f" as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later"
        " version."
    )


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
# The disclaimer's opening tells the two-clause terms from the beginning of the three-clause ones.
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES,"
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

# Notices by SPDX identifier: the usual one-line forms, the standard header texts, the terms of the
# short licences and the titles by which the full texts of the long ones begin.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", _gnu_header("program", "General Public", "2")),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License version 2 as published by the Free Software Foundation.",
    ),
    ("GPL-3.0", _gnu_header("program", "General Public", "3")),
    *(
        (license, _gnu_header(work, name, version))
        for work in ("library", "program")
        for license, name, version in (
            ("LGPL-2.0", "Library General Public", "2"),
            ("LGPL-2.1", "Lesser General Public", "2.1"),
            ("LGPL-3.0", "Lesser General Public", "3"),
        )
    ),
    ("AGPL-3.0", _gnu_header("program", "Affero General Public", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Zlib", "Released under the zlib License."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it"
        " and redistribute it freely, subject to the following restrictions:",
    ),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which"
        " accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is"
        " available at https://www.eclipse.org/legal/epl-2.0/",
    ),
]


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"))


def pairs(words: Column) -> Column:
    """The pairs of neighbouring words in order; none for fewer than two words."""
    joined = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(F.size(words) > 1, joined).otherwise(F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, templates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Find the licence notices in every document.

    Reads ``doc_id`` and ``text``, and ``license`` and ``notice`` from ``templates``,
    a short list.  A notice may stand anywhere in a text: sentences, lines,
    paragraphs and stretches as long as a template are compared with the templates.
    Of passages that overlap, the most similar one counts (ties: the longer, then the
    first licence by name).  Returns one row per document with a notice: ``doc_id``
    and ``licenses``, its licences in order, each with its best ``similarity``.

    A passage that reaches similarity ``s`` shares at least ``s / (2 - s)`` of a
    template's bigrams, so it holds one of any larger rest of them.  The longest
    bigrams of each template, rare in other texts, are that rest: only passages
    around them are compared, and only if their size allows the similarity.

    * Null and empty texts hold no notice; passages of one word match nothing.
    * Rows that repeat a ``doc_id`` are reported together; an empty table gives an empty result.
    * Further columns are ignored.
    """
    reach = (2 - similarity) / similarity
    words = normalised_words(F.col("notice"))
    known = templates.select("license", F.size(words).alias("template_words"), pairs(words).alias("in_order")).withColumn(
        "template_grams", F.array_distinct("in_order")
    )
    rest = F.floor(F.size("template_grams") * (1 - 1 / reach) + 1e-9).cast("int") + 1
    by_length = F.array_sort(F.transform("template_grams", lambda gram: F.struct((-F.length(gram)).alias("order"), gram.alias("gram"))))
    anchors = known.withColumn("anchor", F.explode(F.slice(by_length, F.lit(1), rest)["gram"])).select(
        "license", "template_words", "template_grams", "anchor", F.array_position("in_order", F.col("anchor")).cast("int").alias("offset")
    )
    listed = anchors.select("anchor", "template_words").collect()  # a few hundred rows
    around = int(reach * max((row.template_words for row in listed), default=0)) + 1
    starts = sorted({row.anchor.split(" ")[0] for row in listed})
    at_anchor = lambda i: F.get("words", i - 1).isin(starts) & F.concat_ws(" ", F.get("words", i - 1), F.get("words", i)).isin(
        sorted({row.anchor for row in listed})
    )
    extracted = lambda pattern: F.regexp_extract_all(F.lower("text"), F.lit(pattern))
    # The row number, which is not deterministic, keeps the words from being extracted anew for each use.
    rows = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        normalised_words(F.col("text")).alias("words"),
        extracted(r"[\p{L}\p{N}]+([^\p{L}\p{N}]*)").alias("gaps"),
    ).where(F.size("words") > 1)
    skipped = F.greatest(F.col("at") - around, F.lit(0))
    ends = lambda pattern: F.filter(F.sequence(F.lit(1), F.size("gaps")), lambda i: F.get("gaps", i - 1).rlike(pattern))
    near = (
        rows.withColumn("at", F.explode(F.filter(F.sequence(F.lit(1), F.size("words") - 1), at_anchor)))
        .select(
            "doc_id",
            "row",
            F.concat_ws(" ", F.get("words", F.col("at") - 1), F.get("words", F.col("at"))).alias("anchor"),
            skipped.alias("skipped"),
            (F.col("at") - skipped).alias("at"),
            *(F.slice(name, skipped + 1, F.lit(2 * around)).alias(name) for name in ("words", "gaps")),
        )
        .select("doc_id", "row", "anchor", "skipped", "at", "words", *(ends(pattern).alias(kind) for kind, pattern in BREAKS.items()))
    )
    start = F.col("at") - F.col("offset") + 1
    spans = [
        F.struct(
            F.greatest(start, F.lit(1)).alias("first"),
            F.least(start + F.col("template_words") - 1, F.size("words")).alias("last"),
        ),
        *(
            F.struct(
                (F.coalesce(F.array_max(F.filter(kind, lambda i: i < F.col("at"))), F.lit(0)) + 1).alias("first"),
                F.coalesce(F.array_min(F.filter(kind, lambda i: i >= F.col("at"))), F.size("words")).alias("last"),
            )
            for kind in BREAKS
        ),
    ]
    size, template_size = F.size("grams"), F.size("template_grams")
    length = F.col("span.last") - F.col("span.first")
    passages = (
        near.join(F.broadcast(anchors), "anchor")
        .withColumn("span", F.explode(F.array_distinct(F.array(*spans))))
        .where(length.between(template_size / reach, template_size * reach))
        .withColumn("grams", F.array_distinct(pairs(F.slice("words", F.col("span.first"), length + 1))))
        .withColumn("similarity", 2 * F.size(F.array_intersect("grams", "template_grams")) / (size + template_size))
        .where(F.col("similarity") >= similarity)
        .select(
            "doc_id",
            "row",
            F.struct(
                (-F.col("similarity")).alias("order"),
                (-length).alias("shortness"),
                "license",
                "similarity",
                (F.col("skipped") + F.col("span.first")).alias("first"),
                (F.col("skipped") + F.col("span.last")).alias("last"),
            ).alias("passage"),
        )
    )
    apart = lambda chosen, passage: ~F.exists(
        chosen, lambda other: (other["first"] <= passage["last"]) & (passage["first"] <= other["last"])
    )
    return (
        passages.groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_set("passage")).alias("passages"))
        .select(
            "doc_id",
            F.explode(
                F.aggregate(
                    "passages",
                    F.filter("passages", lambda _: F.lit(False)),
                    lambda chosen, passage: F.when(apart(chosen, passage), F.concat(chosen, F.array(passage))).otherwise(chosen),
                )
            ).alias("best"),
        )
        .groupBy("doc_id", "best.license")
        .agg(F.max("best.similarity").alias("similarity"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("license", "similarity"))).alias("licenses"))
    )
