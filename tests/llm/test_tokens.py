"""Exact round-trip tests for tokenization, the rANS codec and token files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyweave.llm import rans, token_files, tokens
from skyweave.llm.queries import VOCABULARY_FILE, stored_tokens
from skyweave.llm.rans import Block, CorruptBlock, FrequencyTable, encode_block
from skyweave.llm.token_files import read_token_files, write_token_files
from skyweave.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum_ids,
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def word_vocabulary(spark):
    return Vocabulary.load(spark, VOCABULARY_FILE, end_id=2)


def encode_to_id_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        " ",
        "'s",
        "\x01",
        "e",
        "́",
        "Σ",
        "İ",
        "12",
        "<|endoftext|>",
        "the",
        ".",
    ]
)


@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_cached_encoding_matches_reference_tokenizer(
    word_vocabulary, library_ids, texts
):
    assert encode_to_id_lists(word_vocabulary, texts) == [
        [*library_ids(text), 2] for text in texts
    ]


def test_full_cache_does_not_change_token_ids(
    word_vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 16)
    monkeypatch.setattr(tokens, "CACHED_IDS", 300)
    encoder = tokens._Encoder(word_vocabulary.definition.value)
    rng = random.Random(0)
    words = make_vocabulary(60)
    for texts in ([make_random_text(rng, words, 20)] for _ in range(30)):
        assert encode_to_id_lists(encoder, texts) == list(map(library_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts(spark):
    byte_vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=50256)
    reference = Tokenizer.from_str(byte_vocabulary.definition.value)
    assert encode_to_id_lists(byte_vocabulary, EDGE_CASE_TEXTS) == [
        [*reference.encode(text or "").ids, 50256] for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 5000, 70_001])
@pytest.mark.parametrize("n_symbols", [1, 3, 70_000])
def test_blocks_decode_fully_and_from_any_checkpoint(length, n_symbols, monkeypatch):
    monkeypatch.setattr(rans, "SEGMENT_STEPS", 50)
    symbols = np.random.default_rng(length).zipf(1.3, length) % n_symbols
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=n_symbols))
    block = Block(encode_block(symbols, table), table)
    assert np.array_equal(block.decode(), symbols)
    assert np.array_equal(
        block.decode(length // 3, length // 2), symbols[length // 3 : length // 2]
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 1_000_000) % 5000
    counts = np.bincount(symbols, minlength=50_000)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert (
        len(encode_block(symbols, FrequencyTable.from_counts(counts)))
        < 1.03 * entropy_bytes
    )


def test_detects_corrupt_blocks_and_mismatched_frequency_table():
    symbols = np.arange(1000) % 7
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=8))
    data = encode_block(symbols, table)
    # Deliberately corrupted blocks: truncated, bit-flipped and empty.
    for corrupted in (data[:-9], data[:60] + bytes([data[60] ^ 1]) + data[61:], b""):
        with pytest.raises(CorruptBlock):
            Block(corrupted, table)
    with pytest.raises(CorruptBlock):
        Block(data, FrequencyTable.from_counts(np.arange(8)))
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.array([7]), table)


def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, word_vocabulary, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "MAX_FILE_TOKENS", 6000)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1500)
    rng = random.Random(2)
    words = make_vocabulary(300)
    rows = with_edge_case_rows(
        [make_random_text(rng, words, rng.randint(1, 120)) for _ in range(120)]
    )
    write_token_files(documents(spark, rows), str(tmp_path), word_vocabulary)

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    stored = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sort_rows(stored) == sort_rows(
        (doc_id, [*library_ids(text), 2]) for doc_id, text in rows
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in stored),
    ][:-1]
    expected_doc_ids = [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.doc_id for row in actual] == expected_doc_ids

    paths = sorted(tmp_path.glob("blocks/*.parquet"))
    written_doc_ids = [
        doc_id
        for path in paths
        for block in pq.read_table(path)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(paths) > 2 and written_doc_ids == expected_doc_ids
    rows_in_range = read_token_files(spark, str(tmp_path), id_range=(0, 47)).collect()
    assert sort_rows(rows_in_range) == sort_rows(
        row for row in actual if row.doc_id in range(48)
    )


def test_duplicate_rows_are_balanced_across_files(
    spark, word_vocabulary, library_ids, tmp_path, monkeypatch
):
    text = "the same row again"
    tokens_per_row = len(library_ids(text)) + 1
    monkeypatch.setattr(token_files, "MAX_FILE_TOKENS", 300 * tokens_per_row)
    write_token_files(
        documents(spark, [(7, text)] * 1200), str(tmp_path), word_vocabulary
    )
    tokens_per_file = [
        sum(pq.read_table(path)["n_tokens"].to_pylist())
        for path in tmp_path.glob("blocks/*.parquet")
    ]
    assert len(tokens_per_file) == 4 and max(tokens_per_file) <= 400 * tokens_per_row
    starts = sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    )
    assert starts == list(range(0, 1200 * tokens_per_row, tokens_per_row))


def test_empty_corpus_round_trips(spark, word_vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), word_vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_tokens_match_reference_tokenizer(spark, tiny_tables, library_ids):
    expected, start = [], 0
    for document in sorted(
        read_table_rows(tiny_tables, "documents"),
        key=lambda document: document["doc_id"],
    ):
        ids = [*library_ids(document["text"]), 2]
        expected.append((document["doc_id"], start, len(ids), checksum_ids(ids)))
        start += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, tiny_tables).collect())) == expected
