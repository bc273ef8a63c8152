"""Tests that mixture targets match exact arithmetic, sampling rates are optimal and copy counts meet the targets."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from skyweave.llm import mixing
from skyweave.llm.mixing import (
    Mixture,
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from skyweave.llm.queries import MIXTURE, source_mix
from tests.llm.corpus import documents, sort_rows, read_table_rows, split_into_words


def reference_mixture_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(source_names)}
    targets = {}
    while True:
        words_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        if not (
            capped_sources := [
                name
                for name, weight in weights.items()
                if weight * words_per_weight > 2 * sizes[name]
            ]
        ):
            return targets | {
                name: float(weight * words_per_weight)
                for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = (
        ["Zed"] * 700
        + ["alpha"] * 300
        + ["beta"] * 330
        + ["é"] * 20
        + [""] * 420
        + [None] * 310
        + ["🙂"]
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (None, "no id", "beta"),
        (-1, None, "beta"),
        (-2, "", "void"),
        (-3, "w " * 4000, "Zed"),
    ]
    return [*rows, rows[0], rows[0], *edge_case_rows]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows), MIXTURE).collect()


def test_rates_are_exponentially_tilted_and_copies_meet_targets(rows, plan):
    assert sort_rows(row[:3] for row in plan) == sort_rows(
        (doc_id, source, len(split_into_words(text))) for doc_id, text, source in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
    for source, target in reference_mixture_targets(rows).items():
        source_rows = by_source[source]
        assert {
            (row.source_size, round(row.target - target, 6)) for row in source_rows
        } == {(sum(row.size for row in source_rows), 0)}
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        smallest_step = min(
            (row.size for row in source_rows if row.copies < row.rate), default=0
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=smallest_step / 2 + 0.5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 1.999
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_is_independent_of_row_order_and_partitioning(spark, rows, plan):
    assert sort_rows(
        plan_mix(documents(spark, rows[::-1], partitions=7), MIXTURE).collect()
    ) == sort_rows(plan)


def test_rounding_fills_remaining_budget_with_short_documents_when_long_one_does_not_fit(
    spark,
):
    # Widely spaced rates make the queue order deterministic. Each of the two long documents ends one rounding pass.
    queues = {
        ("exact", 1000): [
            (5000, 1 - 1e-15),
            (300, 1 - 1e-8),
            (900, 0.5),
            *[(1, 1e-12)] * 800,
        ],
        ("overshoots", 1001): [(5000, 0.5), *[(3, 1e-12)] * 400],
        ("stays short", 1000): [(5000, 0.5), *[(3, 1e-12)] * 400],
    }
    rows = [
        (*source, doc_id, *doc)
        for source, queue in queues.items()
        for doc_id, doc in enumerate(queue)
    ]
    rates_df = spark.createDataFrame(
        rows, "stratum string, owed bigint, doc_id bigint, size bigint, rate double"
    )
    copy_counts = Counter()
    for row in mixing._round_rates(rates_df, len(queues), seed=0).collect():
        copy_counts[row.stratum, row.size] += row.copies
    assert +copy_counts == {
        ("exact", 300): 1,
        ("exact", 1): 700,
        ("overshoots", 3): 334,
        ("stays short", 3): 333,
    }


def test_mix_documents_resamples_whole_rows_by_named_weights(spark):
    rows = [(1, "a b c d", "up")] * 2 + [
        (2, "e f g h", "down"),
        (3, "i j k l", "down"),
        (4, "m n o p", None),
    ]
    docs = documents(spark, rows)
    mixed_df = mix_documents(
        docs,
        Mixture(named_weights({"up": 6, "down": 1}), total_share=1.4, max_copies=4),
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"up": 6, "down": 1}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_is_unchanged(spark, rows):
    plan = plan_mix(documents(spark, rows), MIXTURE).collect()
    assert [(row.target, row.copies) for row in plan] == [(0, 1)] * len(rows)


def test_source_mix_meets_targets_within_document_granularity(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(tiny_tables, "documents")
    ]
    actual_by_id = {row.doc_id: row for row in source_mix(spark, tiny_tables).collect()}
    for source, target in reference_mixture_targets(rows).items():
        source_rows = [
            actual_by_id.pop(doc_id) for doc_id, _, name in rows if name == source
        ]
        assert source_rows[0].target == pytest.approx(target) and all(
            row.taken in (0, row.size, 2 * row.size) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
    assert not actual_by_id


def test_upsampling_of_duplicate_rows_is_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_RUN", 40)
    mixed_df = mix_documents(
        documents(spark, [(7, "the same row", "web")] * 1000),
        Mixture(cyclic_weights([1]), total_share=1.5),
    )
    rows_per_task = (
        mixed_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(rows_per_task) == 1500 and max(rows_per_task) <= 500
