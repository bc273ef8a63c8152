"""Tests for data skew handling, predicate pushdown and column pruning."""

import statistics
from collections import Counter

import numpy as np
import pytest

from skyweave.operators import boxes, clipping
from skyweave.operators.clipping import clipped_means
from skyweave.operators.joins import lookup_join, spread_join
from skyweave.operators.neighbours import RadiusSearch, nearest_anywhere
from skyweave.operators.ranking import (
    compute_exact_medians,
    with_object_groups,
    with_rank,
)
from skyweave.plans.searches import radius_pairs
from skyweave.session import setting
from tests.plans import get_plan_metrics
from tests.sky import (
    catalog,
    compute_clipped_mean,
    make_dataframe,
    scatter,
    pairwise_separations,
    to_sorted_tuples,
)


@pytest.fixture
def many_slices(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_ranks_are_consecutive_across_partitions(spark, many_slices):
    groups = {"hot": range(300), "": range(5), None: range(40)}
    rows = [(name, -value) for name, values in groups.items() for value in values]
    ranked_rows = with_rank(
        make_dataframe(spark, rows, "name string, value int"), ["name"], ["value"]
    ).collect()
    assert len(ranked_rows) == 345
    assert all(
        row.n_ranked == len(groups[row.name])
        and row.rank == row.value + row.n_ranked - 1
        for row in ranked_rows
    )


def test_object_group_ids_restart_in_every_cell(spark, many_slices):
    df = spark.range(25).selectExpr(
        "id AS row_id", "-id div 2 AS object_id", "int(id >= 20) AS healpix"
    )
    group_sizes_df = (
        with_object_groups(df, group_size=8)
        .groupBy("healpix", "object_group_id")
        .count()
    )
    assert to_sorted_tuples(group_sizes_df) == [
        (0, 0, 8),
        (0, 1, 8),
        (0, 2, 4),
        (1, 0, 5),
    ]


def test_exact_medians(spark, many_slices):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.integers(0, 50, size).astype(float).tolist()
        for size in (1, 2, 7, 400)
    }
    df = make_dataframe(
        spark,
        [(size, v) for size, values in groups.items() for v in [*values, None]],
        "size int, v double",
    )
    assert to_sorted_tuples(compute_exact_medians(df, ["size"], "v")) == [
        (n, n, statistics.median(v)) for n, v in groups.items()
    ]


def test_single_task_and_distributed_clipping_match_reference(spark, monkeypatch):
    monkeypatch.setattr(clipping, "OFFSETS_PER_TASK", 100)
    rng = np.random.default_rng(0)
    groups = {size: rng.standard_t(3, (size, 2)) * 0.05 for size in (1, 90, 120, 300)}
    rows = [
        (size, *offset)
        for size, offsets in groups.items()
        for offset in offsets.tolist()
    ]
    actual = to_sorted_tuples(
        clipped_means(
            make_dataframe(spark, rows, "size int, east double, north double"), "size"
        )
    )
    np.testing.assert_allclose(
        actual,
        [
            (size, size, *compute_clipped_mean(offsets))
            for size, offsets in groups.items()
        ],
        atol=1e-12,
    )


def test_lookup_join_to_aggregate_uses_skew_join_optimization(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_spread_join_bounds_partition_size_for_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 0, nullif(id, 1)) AS key")
    lookup_df = spark.range(5000).selectExpr("id div 2 AS key", "id AS value")
    actual = to_sorted_tuples(
        spread_join(df, lookup_df, ["key"], 100).selectExpr("*", "spark_partition_id()")
    )
    assert [row[:-1] for row in actual] == to_sorted_tuples(df.join(lookup_df, "key"))
    assert max(Counter(row[-1] for row in actual).values()) <= 400


def test_spread_join_does_not_recompute_key_counts_for_each_side(spark):
    df = spark.range(300).selectExpr("id", "if(id % 2 = 0, 0, nullif(id, 1)) AS key")
    joined_df = spread_join(
        df, spark.range(500).selectExpr("id AS key").filter("key < 200"), ["key"], 100
    )
    assert len(joined_df.collect()) == 150 + 99
    assert sorted(get_plan_metrics(joined_df, "Range", "numOutputRows", "id")) == [
        300,
        500,
    ]


def test_distant_search_partition_count_scales_with_query_count(spark, monkeypatch):
    monkeypatch.setattr(boxes, "SEARCHES_PER_TASK", 50)
    monkeypatch.setattr(boxes, "CANDIDATES_PER_TASK", 20 * boxes.POINTS_PER_BOX)
    rng = np.random.default_rng(7)
    left = scatter(rng, (50.0, 10.0), 3000, 1000)
    right = scatter(rng, (90.0, 10.0), 3000, 100)
    result_df = nearest_anywhere(catalog(spark, left), catalog(spark, right))
    matched_pairs = sorted(
        (row.left_row_id, row.right_row_id) for row in result_df.collect()
    )
    assert matched_pairs == list(
        enumerate(pairwise_separations(left, right).argmin(axis=1))
    )
    assert max(get_plan_metrics(result_df, "Exchange", "numPartitions", "box#")) >= 50


def test_radius_search_avoids_join_explosion_on_duplicate_positions(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS row_id", "10D + id div 99999 AS ra", "ra AS decl"
    )
    search = RadiusSearch(duplicates_df)
    assert to_sorted_tuples(
        search.nearest(duplicates_df).groupBy("right_row_id").count()
    ) == [(0, 99_999), (99_999, 1)]
    assert to_sorted_tuples(search.count(duplicates_df)) == [(0, 99_999**2 + 1)]


def test_left_side_skew_alone_marks_coarse_tile_as_crowded(spark):
    left_df = spark.range(100_000).selectExpr(
        "id AS row_id", "10D + id div 99999 AS ra", "ra AS decl"
    )
    right_df = spark.range(500).selectExpr(
        "id AS row_id", "10D AS ra", "10 + id / 1e5 AS decl"
    )
    search = RadiusSearch(right_df, 30.0, expected=left_df)
    assert search.is_crowded and not RadiusSearch(right_df, 30.0).is_crowded
    assert to_sorted_tuples(
        search.nearest(left_df, k=2).groupBy("right_row_id").count()
    ) == [(0, 99_999), (1, 99_999)]


def test_left_side_skew_with_moderate_right_duplicates_splits_finest_tile(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("id AS row_id", "10D AS ra", "10D AS decl")
        for size in (30_000, 1500)
    )
    search = RadiusSearch(right_df, expected=left_df)
    assert search.is_crowded and not RadiusSearch(right_df).is_crowded
    assert to_sorted_tuples(
        search.nearest(left_df).groupBy("right_row_id").count()
    ) == [(0, 30_000)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_tables, capsys):
    radius_pairs(spark, tiny_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<row_id:bigint,object_id:bigint,ra:double,decl:double>"
        in plan
    )
    assert "GreaterThanOrEqual(decl,-90.0)" in plan
