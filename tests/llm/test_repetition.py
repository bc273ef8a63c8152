"""Tests for the repetition rules against a brute-force reference implementation."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyweave.llm.queries import repetition_report
from skyweave.llm.repetition import (
    RepetitionLimits,
    lcp_array,
    apply_repetition_rules,
    suffix_array,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
    split_into_words,
)


def brute_force_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.integers(1, 3), max_size=80))
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_naive_suffix_sort(symbols):
    symbols = [*symbols, 0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [0] + [
        len(commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    order = suffix_array(np.array(symbols))
    assert order.tolist() == expected_order
    assert lcp_array(np.array(symbols), order).tolist() == expected_lcp


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [
            make_random_text(rng, ["a", "bé", "c\n"], rng.randint(0, 70))
            for _ in range(150)
        ]
    )
    actual = apply_repetition_rules(documents(spark, rows)).collect()
    expected = [(doc_id, *brute_force_counts(text)) for doc_id, text in rows]
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert max(row.longest_repeat for row in actual) == 2999


def test_reports_repeat_spans_and_enforces_fraction_and_length_limits(spark):
    filler = [f"w{i}" for i in range(400)]
    passage = " ".join(make_vocabulary(12))
    texts = [
        "é a b c d e x a b c d e",
        " ".join([passage, *filler, passage]),
        " ".join(["p q r s t", *filler, "p q r s t"]),
        " ".join(["lengthy " * 6, *filler[:40]]),
    ]
    actual = sorted(
        apply_repetition_rules(
            documents(spark, list(enumerate(texts))), RepetitionLimits(5, 0.2, 10)
        ).collect()
    )
    assert [tuple(span) for span in actual[0].repeat_spans] == [(2, 11), (14, 23)]
    assert [(row.longest_repeat, row.kept) for row in actual] == [
        (5, False),
        (12, False),
        (5, True),
        (5, False),
    ]


def test_empty_table_returns_no_rows(spark):
    assert apply_repetition_rules(documents(spark, [])).collect() == []


def test_repetition_report_covers_every_document(spark, tiny_tables):
    actual_by_id = {
        row.doc_id: row for row in repetition_report(spark, tiny_tables).collect()
    }
    for document in read_table_rows(tiny_tables, "documents"):
        row = actual_by_id.pop(document["doc_id"])
        assert row[1:6] == brute_force_counts(document["text"])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
    assert not actual_by_id
