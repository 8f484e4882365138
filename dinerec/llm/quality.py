"""Text quality measures and adaptive per-group thresholds.

Every document is measured once.  Documents that fail two plain rules go; the
others are judged against their peers: mergeable quantile sketches of each
measure, kept per language and source, give thresholds that follow each group's
own distribution.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerec.session import broadcast_if_small, materialize

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rules that hold for every group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Items a quantile sketch keeps exactly; larger groups are summarised within about 0.3 % of rank.
SKETCH_SIZE = 1024
# Documents at which a group's own spread and that of the wider group count equally; a few documents
# show where their group lies, but not yet how far it spreads.
EVEN_WEIGHT = 20
# A value is an outlier beyond this many spreads outside the middle half of its group.
OUTLIER_SPREADS = 4
# The judged ratios, each as SQL and with the least spread that counts as a real difference between texts.
RATIOS = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.1),
}


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    count_of = lambda characters: len(data) - len(data.translate(None, characters))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - count_of(WHITE_SPACE),
        count_of(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of ``WINDOW_WORDS`` words that occurs at least twice."""
    n_windows = len(words) - WINDOW_WORDS + 1
    if n_windows < 2:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:n_windows].tolist()
    windows = list(map(joined.__getitem__, map(slice, starts, ends[WINDOW_WORDS - 1 :].tolist())))
    counts = Counter(windows)
    if len(counts) == n_windows:
        return 0
    repeated = np.fromiter(map(counts.__getitem__, windows), np.int64, n_windows) > 1
    covered = np.convolve(repeated, np.ones(WINDOW_WORDS, np.int64)) > 0
    return int(covered.sum())


def measures_of(text: str) -> Column:
    """A struct of the ``MEASURES`` of the column ``text``; a null text has no words."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure_texts(texts: pa.Array) -> pa.Array:
        values = [measure(text.as_py() or "") for text in texts]
        columns = np.array(values, np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), list(MEASURES))

    return measure_texts.asNondeterministic()(text)  # so that no plan evaluates it twice


def thresholds(measured: DataFrame) -> DataFrame:
    """``(lang, source, <ratio>_low, <ratio>_high)`` of every group, from merged quantile sketches.

    One sketch per language, source and ratio is built in a single aggregation;
    the coarser levels merge these sketches instead of reading the rows again.

    The middle half is always the group's own.  Its spread is blended with that of
    the language, and the language's with that of all documents, by weights that rise
    smoothly with the number of documents, so no group changes its rule at some size.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.expr(ratio), F.lit(SKETCH_SIZE)).alias(name) for name, (ratio, _) in RATIOS.items()),
    )
    groups = materialize(groups)
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATIOS)]
    by_language = groups.groupBy("lang").agg(*merged)
    overall = groups.agg(*merged)
    level = lambda table, prefix, *keys: table.select(*keys, F.struct("n", *RATIOS).alias(prefix))
    levels = (
        level(groups, "own", "lang", "source")
        .join(level(by_language, "language", "lang"), "lang")
        .join(F.broadcast(level(overall, "all")))  # one row
    )
    bounds = []
    for name, (_, least_spread) in RATIOS.items():
        quantile = lambda prefix, rank, name=name: F.kll_sketch_get_quantile_double(f"{prefix}.{name}", F.lit(rank))
        spread = quantile("all", 0.75) - quantile("all", 0.25)
        for prefix in ("language", "own"):
            weight = F.col(f"{prefix}.n") / (F.col(f"{prefix}.n") + EVEN_WEIGHT)
            spread = weight * (quantile(prefix, 0.75) - quantile(prefix, 0.25)) + (1 - weight) * spread
        reach = OUTLIER_SPREADS * F.greatest(spread, F.lit(least_spread))
        bounds += [(quantile("own", 0.25) - reach).alias(f"{name}_low"), (quantile("own", 0.75) + reach).alias(f"{name}_high")]
    return materialize(levels.select("lang", "source", *bounds))


def _measured(docs: DataFrame, *carried: Column) -> DataFrame:
    """``carried`` columns, the group and the measures of every row, and whether it fails the base rules."""
    # A prefix tells a missing name from an empty one.
    groups = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c) for c in ("lang", "source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    names = [f"carried_{i}" for i in range(len(carried))]
    rows = docs.select(*(c.alias(name) for c, name in zip(carried, names, strict=True)), *groups, measures_of("text").alias("measures"))
    return rows.select(*names, "lang", "source", "measures.*").withColumn("base_failed", failed)


def _judged(measured: DataFrame) -> DataFrame:
    """``measured`` with ``kept``, the verdict by the thresholds of each row's group."""
    inside = F.lit(True)
    for name, (ratio, _) in RATIOS.items():
        inside = inside & F.expr(ratio).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    bounds = broadcast_if_small(thresholds(measured.where("NOT base_failed")))
    return measured.join(bounds, ["lang", "source"], "left").withColumn("kept", ~F.col("base_failed") & inside)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether it stays.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; returns one row per input
    row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` % of words in repeated windows.  The others are kept
    unless a ratio lies far outside the middle half of their language and source,
    as seen among documents that pass the base rules.

    * A null or empty text has no words and fails the base rules.
    * Null languages and sources form groups of their own.
    * Repeated rows all appear; an empty table gives an empty result; further columns are ignored.
    """
    measured = materialize(_measured(docs, F.col("doc_id").cast("long")))
    return _judged(measured).select(F.col("carried_0").alias("doc_id"), *MEASURES[:5], "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` would keep, with all their columns.

    Texts are measured twice, for the thresholds and for the verdict, so that none is shuffled or stored.
    """
    return _judged(_measured(docs, F.struct("*"))).where("kept").select("carried_0.*")
