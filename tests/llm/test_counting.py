"""Test corpus counts against a Python ``Counter``, with direct and multi-stage routing to shards."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from skyweave.llm import counting
from skyweave.llm.counting import KeySpace, KeyCounts, map_with_corpus_counts
from skyweave.llm.words import mix64
from tests.llm.corpus import documents
from tests.plans import get_plan_metrics


def check_counts(spark, n_texts):
    """Verify counts of skewed integers (a third are 0) in two key spaces: all values and odd values only."""
    rng = random.Random(n_texts)
    docs = [
        [max(0, rng.randrange(-n_texts, 2 * n_texts)) for _ in range(60)]
        for _ in range(n_texts)
    ] + [[]]

    def count_block_keys(rows):
        numbers = np.array(" ".join(rows["text"].to_pylist()).split(), np.uint64)
        values_by_space = [numbers, numbers[numbers % 2 == 1]]
        uniques_by_space = [
            np.unique(mix64(values), return_index=True, return_counts=True)
            for values in values_by_space
        ]
        distinct_values = np.concatenate(
            [
                values[first_indices]
                for values, (_, first_indices, _) in zip(
                    values_by_space, uniques_by_space
                )
            ]
        )
        return SimpleNamespace(
            numbers=distinct_values,
            tallies=[KeyCounts(keys, counts) for keys, _, counts in uniques_by_space],
        )

    counts_df = map_with_corpus_counts(
        documents(
            spark, list(enumerate(" ".join(map(str, doc)) for doc in docs))
        ).select("doc_id", "text"),
        [KeySpace(60 * n_texts), KeySpace(30 * n_texts, bits=48)],
        count_block_keys,
        lambda rows, block, counts: {
            "number": block.numbers.astype(np.int64),
            "n": np.concatenate(counts),
        },
        "number bigint, n bigint",
    )
    assert set(map(tuple, counts_df.collect())) == set(
        Counter(number for doc in docs for number in doc).items()
    )
    return counts_df


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(counting, "KEYS_PER_SHARD", 600)


@pytest.mark.parametrize("fan_out", [100, 5, 3])
def test_counts_are_exact_for_any_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(counting, "MAX_FAN_OUT", fan_out)
    check_counts(spark, 200)


def test_shuffle_records_do_not_grow_quadratically(spark, monkeypatch):
    monkeypatch.setattr(counting, "MAX_FAN_OUT", 12)
    small_shuffle_records, large_shuffle_records = (
        max(
            get_plan_metrics(
                check_counts(spark, n_texts),
                "Exchange",
                "shuffleRecordsWritten",
                "noise",
            )
        )
        for n_texts in (120, 1440)
    )
    assert large_shuffle_records < 1.5 * 12 * small_shuffle_records
