"""Chat formatting with token-aligned loss masks.

A conversation is rendered whole, encoded once with character offsets, and the
assistant turns' spans are matched to token spans by binary search.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerec.llm.byte_bpe import SPLIT_PATTERN

# The template: <|turn|>role<|text|>text<|end|> for each turn.
TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# Strings that steer some chat template; inside a text they are escaped.
CONTROL = (*MARKERS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
LEARNED_ROLE = "assistant"

# A control string is escaped by a backslash after its first character; one that already has
# backslashes there gets one more, so taking one away restores every text.
_TAILS = "|".join(regex.escape(c[1:]) for c in CONTROL)
_PLAIN = regex.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = regex.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = regex.compile(rf"{regex.escape(TURN)}(.*?){regex.escape(TEXT)}(.*?){regex.escape(END)}", regex.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the ``[start, end)`` character spans of its learned texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation, as they were before rendering."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def token_ranges(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """``[first, last)`` token numbers that cover each character span; both inputs are sorted."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    return np.stack([first, last], axis=1)


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary with the template's markers as tokens of their own, and the bytes of each token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    # One id after the vocabulary stays free: models of these vocabularies end texts with it.
    markers = {marker: max(ranks.values()) + 2 + i for i, marker in enumerate(MARKERS)}
    sizes = np.zeros(max(markers.values()) + 1, np.int64)
    for token, rank in [*ranks.items(), *markers.items()]:
        sizes[rank] = len(token)
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=markers), sizes


def encode_with_offsets(text: str, rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``text`` and the ``[start, end)`` characters of each token.

    A token of a character's inner bytes covers the whole character.
    """
    encoding, sizes = _encoding(rank_file)
    ids = encoding.encode_to_numpy(text, allowed_special="all")
    ends = np.cumsum(sizes[ids])
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80)  # of each byte, counted from 1
    return ids, np.stack([character[ends - sizes[ids]] - 1, character[ends - 1]], axis=1) if len(ids) else np.empty((0, 2), np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list of integers per array."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).astype(np.int32)))


_FORMATTED = "conv_id long, n_turns long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_ranges array<struct<first:int,last:int>>"


def format_conversations(conversations: DataFrame, rank_file: str) -> DataFrame:
    """Render, encode and mask every conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  ``rank_file`` is the path of a
    byte-level vocabulary in tiktoken's format, read where the job is submitted.
    Returns one row per ``conv_id``: ``n_turns``, the ``formatted`` string, its
    ``token_ids`` with their character offsets, and ``loss_ranges``, the token
    ranges of the assistant's texts.  Markers are tokens of their own, so a range
    covers its text exactly.

    * Turns go by ``turn``, null first; equal turns by role, then text.  Repeated rows stay.
    * Null roles and texts count as empty; an empty assistant text has no range.
    * Nothing tells which rows with a null ``conv_id`` belong together: each is a conversation of one turn.
    * An empty table gives an empty result; further columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, ids, offsets, ranges = [], [], [], []
            for turns in batch.column("turns").to_pylist():
                formatted, spans = render([(turn["role"], turn["text"]) for turn in turns])
                tokens, characters = encode_with_offsets(formatted, ranks)
                texts.append(formatted)
                ids.append(tokens)
                offsets.append(characters)
                ranges.append(token_ranges(characters, spans))
            first, last = (_lists([r[:, side] for r in ranges]) for side in (0, 1))
            columns = {
                "conv_id": batch.column("conv_id"),
                "n_turns": pc.list_value_length(batch.column("turns")).cast(pa.int64()),
                "formatted": pa.array(texts, pa.string()),
                "token_ids": _lists(ids),
                "token_starts": _lists([o[:, 0] for o in offsets]),
                "token_ends": _lists([o[:, 1] for o in offsets]),
                "loss_ranges": pa.ListArray.from_arrays(
                    first.offsets, pa.StructArray.from_arrays([first.values, last.values], ["first", "last"])
                ),
            }
            yield pa.record_batch(columns)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    grouped = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    single = rows.where("conv_id IS NULL").select("conv_id", F.array("turn").alias("turns"))
    return grouped.union(single).mapInArrow(encode, _FORMATTED)


def learned_texts(formatted: pa.RecordBatch) -> list[str]:
    """The text that the masked tokens of each formatted conversation cover, unescaped."""
    starts, ends, ranges = (formatted.column(name) for name in ("token_starts", "token_ends", "loss_ranges"))
    character_starts, character_ends = (column.values.to_numpy() for column in (starts, ends))
    found = []
    for text, base, spans in zip(formatted.column("formatted").to_pylist(), starts.offsets.to_pylist(), ranges.to_pylist(), strict=False):
        pieces = ((character_starts[base + r["first"]], character_ends[base + r["last"] - 1]) for r in spans)
        found.append("".join(unescape(text[start:end]) for start, end in pieces))
    return found
