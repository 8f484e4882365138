"""Language identification with word-first backoff.

A text is scored word by word.  A known word adds its log frequency in each
language; an unseen word falls back to its longest known character n-grams.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model learns from, per language (an expected number, drawn by a hash
# of id and text). It bounds the model's size; every word of these documents is learned.
SAMPLE_DOCS = 250
# Longest character n-gram tried for an unseen word; word edges count as characters.
LONGEST_GRAM = 5
# Words whose scores a task remembers between documents.
CACHED_WORDS = 1 << 17
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words and of character n-grams; models compare by name."""

    name: str
    languages: tuple[str, ...] = field(compare=False)
    words: dict[str, tuple[float, ...]] = field(compare=False, repr=False)
    grams: dict[str, tuple[float, ...]] = field(compare=False, repr=False)

    def score(self, word: str) -> Sequence[float]:
        """Evidence of one lower-case word for each language."""
        known = self.words.get(word)
        if known:
            return known
        edged = f" {word} "
        lookup = self.grams.get
        for size in range(min(LONGEST_GRAM, len(edged)), 0, -1):
            found = [logs for i in range(len(edged) - size + 1) if (logs := lookup(edged[i : i + size]))]
            if found:
                return [sum(logs) / len(found) for logs in zip(*found, strict=True)]
        return [0.0] * len(self.languages)


def _log_shares(counts: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
    """Smoothed log share of each key in each language, centred so that languages compare."""
    if not counts:
        return {}
    table = np.array(list(counts.values())) + 0.5
    logs = np.log(table / table.sum(axis=0))
    return dict(zip(counts, map(tuple, (logs - logs.mean(axis=1, keepdims=True)).tolist()), strict=True))


def build_model(word_counts: Iterable[tuple[str, str, int]]) -> LanguageModel:
    """Model of ``(language, word, count)`` rows."""
    rows = list(word_counts)
    languages = tuple(sorted({language for language, _, _ in rows}))
    column = {language: i for i, language in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    by_size: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_GRAM)]
    for language, word, count in rows:
        words[word][column[language]] += count
        edged = f" {word} "
        for size, grams in enumerate(by_size, 1):
            for i in range(len(edged) - size + 1):
                grams[edged[i : i + size]][column[language]] += count
    grams = {gram: logs for level in by_size for gram, logs in _log_shares(level).items()}
    return LanguageModel(uuid.uuid4().hex, languages, _log_shares(words), grams)


def fit_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample of ``labelled`` documents.

    About ``sample_docs`` documents per language are drawn by a hash of ``doc_id`` and
    ``text``, all of a language with fewer, so every language is learned and the
    sample does not depend on how the table is partitioned.  Rows without text or
    language are left out.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return build_model([])
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    counts = (
        labelled.where(draw < F.element_at(shares, F.col("lang")))
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    return build_model(counts.collect())


class _WordScores(dict):
    """Row number of each word in a growing score table."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.table = np.empty((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[row] = self.model.score(word)
        self[word] = row
        return row

    def predict(self, text: str) -> tuple[str, float]:
        words = _WORD.findall(text.lower())
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self) > CACHED_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        evidence = self.table[rows].sum(axis=0)
        likelihood = np.exp(evidence - evidence.max())
        best = int(likelihood.argmax())
        return self.model.languages[best], float(likelihood[best] / likelihood.sum())


@lru_cache(maxsize=1)
def _word_scores(model: LanguageModel) -> _WordScores:
    """The word scores of ``model``, shared by the tasks that run in one Python worker."""
    return _WordScores(model)


def language_of(text: str, model: LanguageModel) -> Column:
    """The language of the column ``text`` as a struct of ``lang_pred`` and ``score``."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = _word_scores(model)
        found = [scores.predict(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
        )

    return predict.asNondeterministic()(text)  # so that no plan evaluates it twice


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its whole text alone.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the
    probability of that language among those learned.

    * A null text, or one without a letter, is ``und`` with score 0; so is every text when
      nothing was learned.
    * Ties go to the language that sorts first.
    * Repeated rows all appear; an empty table gives an empty result; further columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), language_of("text", model).alias("found")).select("doc_id", "found.*")


def in_held_out_fold(key: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model learns from, by the CRC-32 of ``key`` as text."""
    return F.crc32(F.col(key).cast("string")) % folds == 0
