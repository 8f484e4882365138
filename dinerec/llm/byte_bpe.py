"""Byte-level BPE encoding in linear time, and decoding.

Each match of the split pattern is encoded on its own.  An Aho-Corasick automaton
over all tokens gives the longest token at every byte; the encoder walks these
and steps back to shorter tokens until each token is compatible with the one
before it, which yields exactly the tokens that merging pairs by rank would.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces, and compatible pairs, that a worker remembers.
CACHED_PIECES = 1 << 18
CACHED_PAIRS = 1 << 19

TOKEN_ID = np.dtype("<u4")
UNRANKED = 1 << 32  # above every token id


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of ``piece`` by repeatedly merging the adjacent pair of lowest rank, leftmost first."""
    never = UNRANKED
    parts = [piece[i : i + 1] for i in range(len(piece))]
    merges = [ranks.get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while merges:
        lowest = min(merges)
        if lowest == never:
            break
        at = merges.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del merges[at]
        if at:
            merges[at - 1] = ranks.get(parts[at - 1] + parts[at], never)
        if at < len(merges):
            merges[at] = ranks.get(parts[at] + parts[at + 1], never)
    return [ranks[part] for part in parts]


class ByteBPE(dict):
    """Encoder and decoder of one vocabulary; as a mapping, text pieces to their packed ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.pieces = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.lengths = list(map(len, self.tokens))
        self.prefixes = list(map(self.shorter, range(len(self.tokens))))
        self.pairs: dict[tuple[int, int], bool] = {}  # compatible neighbours, as far as they came up

    def shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of ``token``, or -1."""
        data = self.tokens[token]
        for end in range(len(data) - 1, 0, -1):
            prefix = self.ranks.get(data[:end])
            if prefix is not None:
                return prefix
        return -1

    def compatible(self, before: int, token: int) -> bool:
        """Whether merging keeps ``token`` whole right after ``before`` (-1: at the start)."""
        pair = [before, token] if before >= 0 else [token]
        return merge_by_rank(b"".join(map(self.tokens.__getitem__, pair)), self.ranks) == pair

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, lengths, prefixes, pairs = len(piece), self.lengths, self.prefixes, self.pairs
        longest = [-1] * (size + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # later matches from one start are longer
        open_at = [True] * (size + 1)
        found: list[int] = []
        at, token, before = 0, longest[0], -1
        while at < size:
            while token >= 0:
                if open_at[at + lengths[token]]:
                    fits = pairs.get((before, token))
                    if fits is None:
                        fits = pairs[before, token] = self.compatible(before, token)
                    if fits:
                        break
                token = prefixes[token]
            if token >= 0:
                found.append(token)
                at += lengths[token]
                before, token = token, longest[at]
            else:
                open_at[at] = False  # nothing fits from here after these tokens
                token = found.pop()
                at -= lengths[token]
                before = found[-1] if found else -1
        return found

    def __missing__(self, piece: str) -> bytes:
        packed = self[piece] = np.array(self.encode_piece(piece.encode()), TOKEN_ID).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_PIECES:
            self.clear()
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, TOKEN_ID).tolist()))


@lru_cache(maxsize=1)
def _coder(rank_file: bytes, pattern: str) -> ByteBPE:
    """The coder of a vocabulary, shared by the tasks that run in one Python worker."""
    return ByteBPE(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``rank_file`` is the path of a vocabulary in tiktoken's format, read where the
    job is submitted and sent to the tasks.  ``token_ids`` packs the ids as
    little-endian unsigned 32-bit integers, the layout of token shards.  Strings
    that look like special tokens are ordinary text.

    * A null or empty text has no tokens.
    * Repeated rows all appear; an empty table gives an empty result; further columns are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks, pattern)
        for batch in batches:
            packed = [coder.encode(text.as_py() or "") for text in batch.column(1)]
            sizes = pa.array([len(ids) // TOKEN_ID.itemsize for ids in packed], pa.int64())
            yield pa.record_batch([batch.column(0), sizes, pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, to the rows of ``encode_texts``; null ids stay null."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks, SPLIT_PATTERN)
        for batch in batches:
            ids = batch.column("token_ids")
            texts = pa.array([None if i.as_py() is None else coder.decode(i.as_py()) for i in ids], pa.binary())
            yield pa.record_batch([*batch.columns, texts], ["doc_id", "n_tokens", "token_ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        decode, "doc_id long, n_tokens long, token_ids binary, decoded binary"
    )
