"""Tests that sequence packing is valid, complete and close to the lower bound on the number of sequences."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyweave.llm import packing
from skyweave.llm.packing import assemble_sequences, split_documents, pack
from skyweave.llm.packing_plan import build_linear_groups, plan_packing
from skyweave.llm.queries import VOCABULARY_FILE, packed_pieces
from skyweave.llm.tokens import Vocabulary
from skyweave.session import setting
from tests.llm.corpus import (
    checksum_ids,
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
)


def count_valid_sequences(placements, capacity):
    """Count the sequences in (sequence, offset, length) rows, asserting each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def count_bins(histogram, capacity, n_groups, large_item_fraction=0.2):
    runs = plan_packing(histogram, capacity, n_groups, large_item_fraction)
    items = [(run, i) for run in runs for i in range(run.n_items)]
    ranks = sorted((run.length, run.first_rank + i) for run, i in items)
    assert ranks == [
        (length, rank)
        for length in sorted(histogram)
        for rank in range(histogram[length])
    ]
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.first_offset + i % run.per_bin * run.length,
            run.length,
        )
        for run, i in items
    ]
    return count_valid_sequences(placements, capacity)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=25),
    st.integers(1, 20),
)
@settings(deadline=None, database=None, max_examples=150)
def test_every_item_has_exactly_one_valid_placement(histogram, n_groups):
    count_bins(histogram, 60, n_groups)


def test_linear_groups_have_equal_cardinality_and_descending_lengths():
    groups = build_linear_groups({9: 1, 8: 4, 7: 1, 6: 2}, 3)
    assert list(map(list, groups)) == [[(9, 1), (8, 2)], [(8, 2), (7, 1)], [(6, 2)]]


def test_bin_configurations_find_optimum_on_best_fit_decreasing_worst_case():
    assert count_bins({51: 600, 27: 600, 26: 600, 23: 1200}, 100, n_groups=5) == 900


def test_skewed_corpus_packs_within_half_percent_of_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1.0, 20_000).astype(int) % 4096 + 1
    )
    assert (
        count_bins(Counter(lengths.tolist()), 4096, 256, 0.25)
        <= 1.005 * lengths.sum() / 4096
    )


def test_plan_size_does_not_grow_with_item_count():
    histogram = {length: 10**10 // length for length in range(1, 513)}
    runs = plan_packing(histogram, 512, 64, 0.25)
    assert len(runs) < 5000 and sum(run.n_items for run in runs) == sum(
        histogram.values()
    )


def test_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError, match="lengths"):
        plan_packing({11: 1}, 10, 4, 0.25)


def test_assembled_sequences_match_input_pieces_on_edge_cases(spark, library_ids):
    rng = random.Random(3)
    words = make_vocabulary(200)
    capacity = 128
    rows = with_edge_case_rows(
        [make_random_text(rng, words, rng.randint(1, 60)) for _ in range(150)]
        + ["a common text"] * 80
    )
    pieces_df = split_documents(
        documents(spark, rows),
        Vocabulary.load(spark, VOCABULARY_FILE, end_id=1),
        capacity,
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "0 AS offset", "0 AS rank", "0 AS row"),
        capacity,
        n_groups=32,
    )
    count_valid_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), capacity
    )
    actual = [
        (doc_id, tuple(ids.tolist()))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    expected = [
        (doc_id, piece)
        for doc_id, text in rows
        for piece in batched([*library_ids(text), 1], capacity)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_ranking_of_duplicate_rows_is_deterministic_and_spread_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "HEAP_ROWS", 100)

    def collect_placements(n_partitions):
        ids_df = spark.range(0, 1500, 1, n_partitions).selectExpr(
            "if(id % 3 = 0, id, 7) AS doc_id"
        )
        pieces_df = ids_df.selectExpr(
            "doc_id", "0 AS piece", "doc_id % 10 + 1 AS length"
        )
        return (
            pack(pieces_df, 32)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = collect_placements(8)
        repartitioned = collect_placements(3)
    count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 32
    )
    assert (
        len(actual) == 1500
        and max(Counter(row.task for row in actual if row.doc_id == 7).values()) <= 500
    )
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        row[:-1] for row in repartitioned
    )


def test_empty_table_returns_no_pieces(spark):
    pieces_df = split_documents(
        documents(spark, []), Vocabulary.load(spark, VOCABULARY_FILE, end_id=1), 128
    )
    assert pack(pieces_df, 128).collect() == []


def test_documents_pack_within_one_sequence_of_lower_bound(
    spark, tiny_tables, library_ids
):
    actual = packed_pieces(spark, tiny_tables).collect()
    expected = [
        (
            document["doc_id"],
            piece_index,
            4096 * piece_index,
            len(piece),
            checksum_ids(piece),
        )
        for document in read_table_rows(tiny_tables, "documents")
        for piece_index, piece in enumerate(
            batched([*library_ids(document["text"]), 1], 4096)
        )
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    n_sequences = count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 4096
    )
    assert n_sequences <= math.ceil(sum(row.length for row in actual) / 4096) + 1
