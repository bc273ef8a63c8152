"""Tests for the backoff automaton against a recursive reference implementation of the smoothing formula."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from skyweave.llm import counting
from skyweave.llm.automaton import ROOT, BackoffAutomaton, Smoothing
from skyweave.llm.language_model import Ngrams, score_documents
from skyweave.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
    split_into_words,
)

BOUNDARY = " "


def reference_scores(rows, is_training, order, smoothing=Smoothing()):
    def get_ngrams(text):
        tokens = [BOUNDARY, *split_into_words(text, lower=True), BOUNDARY]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for ngram in get_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (len(train_ngrams) + vocab_size + 1)
        weight = (
            smoothing.strength
            * max(context_counts[ngram[:-1]], 1) ** smoothing.exponent
        )
        return (counts[ngram] + weight * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + weight
        )

    return [
        (
            doc_id,
            len(doc_ngrams := get_ngrams(text)),
            sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            len(train_ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, text in rows
    ]


def assert_same_scores(actual, expected):
    actual = [(row[0], *row[2:7]) for row in actual]
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: repr(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_across_many_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 4000)
    rng = random.Random(order)
    words = [*make_vocabulary(12), "The", "the", *make_vocabulary(3) * 8]
    rows = with_edge_case_rows(
        [
            make_random_text(rng, words, rng.choice([0, 1, 2, 30, 700]))
            for _ in range(60)
        ]
        + ["Unseen word"]
    )
    actual = score_documents(
        documents(spark, rows), col("doc_id") % 3 != 0, order
    ).collect()
    assert_same_scores(
        actual,
        reference_scores(rows, lambda doc_id: bool(doc_id and doc_id % 3), order),
    )


def test_probabilities_sum_to_one_in_every_state():
    texts = ["a b a b c", "a b b", "", "b c a", "unknown"]
    batch = pa.record_batch({"text": texts, "in_training": [True] * 4 + [False]})
    block = Ngrams(batch, order=3)
    counts = [tally.counts for tally in block.tallies]
    word_ids = np.arange(len(counts[0]))
    automaton = BackoffAutomaton(
        (counts[0] + 1) / (counts[0] + 1).sum(),
        block.levels,
        counts,
        word_ids[-1],
        Smoothing(),
    )
    states = [ROOT]
    for state in states:
        next_states, log_probs = automaton.step(np.full(len(word_ids), state), word_ids)
        assert (10**log_probs).sum() == pytest.approx(1)
        states += set(next_states) - set(states)
    assert len(states) == 12


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    rows = list(enumerate(["the cat sat on the mat"] * 21 + ["mat the on sat cat the"]))
    fluent, scrambled = sorted(
        score_documents(documents(spark, rows), col("doc_id") < 20).collect()
    )[-2:]
    assert fluent.unigram_score == pytest.approx(scrambled.unigram_score)
    assert fluent.score > fluent.unigram_score > scrambled.score


@pytest.mark.parametrize("rows", [[], [(1, "never trained"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    actual = score_documents(documents(spark, rows), lit(False)).collect()
    assert [(row.n_known, row.train_tokens, row.score) for row in actual] == [
        (0, 0, 0.0)
    ] * len(rows)


def test_language_model_scores_match_reference_and_reuse_shuffle(
    spark, small_tables, capsys
):
    rows = [
        (document["doc_id"], document["text"])
        for document in read_table_rows(small_tables, "documents")
    ]
    scores_df = language_model_scores(spark, small_tables)
    actual_by_id = {row.doc_id: row for row in scores_df.collect()}
    for doc_id, *counts, base_score, score in reference_scores(
        rows, lambda doc_id: assign_fold(doc_id, 7) != 2, 3
    ):
        row = actual_by_id.pop(doc_id)
        assert list(row[1:5]) == [assign_fold(doc_id, 7) == 2, *counts]
        assert (row.base_score, row.score) == (
            pytest.approx(base_score, rel=1e-12),
            pytest.approx(score, rel=1e-9),
        )
    scores_df.explain()
    assert not actual_by_id and "ReusedExchange" in capsys.readouterr().out
