"""Tokenizers against their libraries; chats and archives as exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from dinerec.llm import byte_bpe, chat, jobs, packing, token_counts, warc

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS, BYTES, SAME_BYTES = (
    f"{FOLDER}/{name}" for name in ("byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json")
)


def odd_texts(count: int) -> list[str | None]:
    """Made-up texts of pieces that tokenizers treat specially."""
    rng = random.Random(7)
    pieces = ["a", "The", "ing", " ", "  ", "\n", "\t", "'s", "'", "1", "²", "é", "é", "İ", "Σ", "J̌", "日本", "🙂", "​", "\x1c", "...", "<|endoftext|>", "xq" * 9]
    return [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(count))]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, row string")


def test_byte_bpe_equals_the_library_and_decodes_back(spark, small_dir):
    texts = odd_texts(400) + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.ByteBPE(file.read()).ranks
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(frame(spark, texts), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and r.n_tokens == len(r.token_ids) // 4


@pytest.mark.parametrize("share", [1, 50, 1_000_000])
def test_token_counts_equal_the_library(spark, share, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_SHARE", share)
    texts = [*odd_texts(300), "same words twice", "same words twice"]
    library = Tokenizer.from_file(WORDS)
    library.no_truncation()
    library.no_padding()
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame(spark, texts), WORDS).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}


def test_stored_truncation_and_padding_are_ignored():
    text = "a long text of many words " * 9
    plain = Tokenizer.from_file(WORDS)
    plain.no_truncation()
    plain.no_padding()
    cut = Tokenizer.from_file(WORDS)
    cut.enable_truncation(4)
    cut.enable_padding(length=99)
    for sample in (text, "short"):
        found = token_counts._tokenizer(cut.to_str()).encode(sample, add_special_tokens=False)
        assert found.ids == plain.encode(sample, add_special_tokens=False).ids


def test_chat_tokens_and_offsets_equal_the_tokenizers_library(spark, small_dir):
    with open(BYTES, "rb") as file:
        ranks = file.read()
    library = Tokenizer.from_file(SAME_BYTES)
    library.no_truncation()
    library.no_padding()
    library.add_special_tokens([AddedToken(marker, normalized=False) for marker in chat.MARKERS])
    library.post_processor = processors.ByteLevel(trim_offsets=False)
    texts = [t or "" for t in odd_texts(400)] + [r.text or "" for r in spark.read.parquet(f"{small_dir}/conversations.parquet").limit(200).collect()]
    for text in texts:
        formatted, _ = chat.render([("user", text.replace("<|endoftext|>", "")), ("assistant", "é" + text.replace("<|endoftext|>", ""))])
        ids, offsets = chat.encode_with_offsets(formatted, ranks)
        expected = library.encode(formatted, add_special_tokens=False)
        assert (ids.tolist(), [tuple(o) for o in offsets.tolist()]) == (expected.ids, expected.offsets)


def test_a_very_long_conversation_and_rows_without_id(spark):
    # Made-up texts: one without any break, one of many short turns.
    rows = [(1, 0, "user", "ab" * 400_000), (1, 1, "assistant", " é" * 300_000), *((None, 0, "assistant", f"text {i}") for i in range(40))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = jobs.conversation_digests(table, BYTES).collect()
    assert sorted(r.loss_chars for r in found if r.conv_id is None) == sorted(len(f"text {i}") for i in range(40))
    assert [(r.n_turns, r.loss_chars, r.loss_sha256) for r in found if r.conv_id == 1] == [
        (2, 600_000, hashlib.sha256((" é" * 300_000).encode()).hexdigest())
    ]


def test_packed_sequences_hold_no_more_tokens_than_their_limit(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source")
    size = packing.n_tokens_of("text", f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    packed = packing.pack_documents(docs, capacity=512, size=size)
    assert packed.groupBy("bin_id").agg(F.sum("length").alias("n")).where("n > 512").isEmpty()
    tokens = {r.doc_id: r.n_tokens for r in byte_bpe.encode_texts(docs, f"{FOLDER}/byte_bpe_multi_50k.tiktoken").collect()}
    assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == tokens


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert byte_bpe.encode_texts(none, RANKS).count() == 0
    assert token_counts.count_tokens(none, WORDS).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up conversations; their texts and roles hold strings that steer chat templates.
    rng = random.Random(9)
    pieces = [*chat.CONTROL, "\\", "<\\|end|>", "[\\\\INST]", "\n", " ", "ok", "é", "🙂", "日本", "!", "<", "|", "", "  "]
    rows = []
    for conversation in range(60):
        for turn in range(rng.randrange(1, 7)):
            text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "assistant", "system", "<|text|>"]), text, 5))
    rows += [(70, None, None, None, 5), (70, 1, "assistant", None, 5), (70, 1, "assistant", "b", 5), (70, 1, "assistant", "a", 5), (None, 0, "user", "x", 5)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns int").repartition(5)
    found = {r.conv_id: r for r in jobs.conversation_digests(table, BYTES).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conversation)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conversation]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert chat.format_conversations(table.limit(0), BYTES).count() == 0


def test_archives_read_back_exactly(spark, tmp_path):
    long = "<p>é</p>" * 200
    html = [long, long, "short", "short", None, "", "\r\n\r\n" + long, long + "WARC/1.1\r\n\r\n", long]
    rows = [(i, None if i == 2 else f"http://example.com/{i}\r\nX: y", h, "x") for i, h in enumerate(html)] + [(None, "u", long, "x"), (8, "again", long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = f"{tmp_path}/archive"
    index = warc.write_archives(pages, folder)
    found = warc.read_records(index, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        payload = (long if r.page_id is None else html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if r.page_id in (0, 1):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 8, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 6"), folder).collect()] == [6]
    for name in {r.file for r in index.collect()}:
        with gzip.open(f"{folder}/{name}") as file:
            assert file.read().startswith(b"WARC/1.1\r\n")
    assert warc.write_archives(pages.limit(0), f"{tmp_path}/none").count() == 0
