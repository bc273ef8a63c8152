"""Test that spatial joins of two large tables are exact and shuffle each side once, without unit vectors."""

from collections import Counter

import numpy as np
import pytest

from skyweave.operators import patches
from skyweave.operators.neighbours import count_pairs_by_ring, nearest
from skyweave.plans import diagnostics
from skyweave.plans.diagnostics import injection_recovery
from skyweave.plans.diagnostics_sql import INJECTION_RECOVERY
from tests.comparison import assert_same_rows, run_sql
from tests.plans import get_plan_metrics
from tests.sky import ARCSEC, catalog, find_pairs_within_radius, to_sorted_tuples
from tests.tables import write_tables
from tests.test_neighbours import ID_COLUMNS, LEFT, RIGHT, find_k_nearest


@pytest.fixture
def everything_is_large(monkeypatch):
    monkeypatch.setattr(patches, "LARGE_SIDE_ROWS", 0)


def test_large_tables_are_shuffled_once_without_unit_vectors(spark):
    df = spark.range(250_000).selectExpr(
        "id AS row_id", "id % 500 / 97D AS ra", "id div 500 / 97D AS decl"
    )
    result_df = nearest(df, df).selectExpr("count_if(left_row_id = right_row_id)")
    assert result_df.collect()[0][0] == 250_000
    assert get_plan_metrics(
        result_df, "Exchange", "shuffleRecordsWritten", "a_row_id"
    ) == [250_000]
    (n_points,) = get_plan_metrics(
        result_df, "Exchange", "shuffleRecordsWritten", "b_row_id"
    )
    assert n_points < 275_000
    assert not any(
        get_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten", axis)
        for axis in ("ax#", "bx#")
    )


@pytest.mark.parametrize(("radius", "k"), [(1.0, 1), (4.0, 3), (400_000.0, 2)])
def test_nearest_in_patches_matches_brute_force(
    spark, everything_is_large, crowding, radius, k
):
    result_df = nearest(catalog(spark, LEFT), catalog(spark, RIGHT), radius, k=k)
    result_df = result_df if k > 1 else result_df.selectExpr("*", "1 AS neighbour_no")
    assert to_sorted_tuples(result_df, *ID_COLUMNS, "neighbour_no") == find_k_nearest(
        LEFT, RIGHT, radius, k
    )


def test_ring_counts_in_patches_include_only_same_key_pairs(
    spark, everything_is_large, crowding
):
    bin_edges = [0.25, 1.0, 8.0]
    left_df, right_df = (
        catalog(spark, side).selectExpr("*", "row_id % 2 AS kind")
        for side in (LEFT, RIGHT)
    )
    same_key_pairs = [
        (sep, i)
        for sep, i, j in find_pairs_within_radius(LEFT, RIGHT, 8.0)
        if i % 2 == j % 2
    ]
    expected = Counter(
        (i, int(np.searchsorted(bin_edges, sep, "right"))) for sep, i in same_key_pairs
    )
    result_df = count_pairs_by_ring(
        left_df, right_df, bin_edges, by=["row_id"], same="kind"
    )
    assert to_sorted_tuples(result_df) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_injected_probes_are_recovered_in_patches(spark, everything_is_large, tmp_path):
    # Probes from two rows at the pole would be equidistant from it, so rounding error would break the tie.
    positions = [position for position in LEFT if position != (250.0, 90.0)]
    tables = write_tables(
        tmp_path,
        image_catalog=[
            (i, i // 2, *position, 1472) for i, position in enumerate(positions)
        ],
    )
    assert_same_rows(
        injection_recovery(spark, tables).toArrow(), run_sql(INJECTION_RECOVERY, tables)
    )


@pytest.mark.parametrize("large_side_rows", [0, patches.LARGE_SIDE_ROWS])
def test_ring_counts_report_total_and_same_key_pairs(
    spark, monkeypatch, crowding, large_side_rows
):
    monkeypatch.setattr(patches, "LARGE_SIDE_ROWS", large_side_rows)
    bin_edges = [0.25, 1.0, 8.0]
    left_df, right_df = (
        catalog(spark, side).selectExpr("*", "nullif(row_id % 3, 0) AS kind")
        for side in (LEFT, RIGHT)
    )
    pairs = [
        ((i, int(np.searchsorted(bin_edges, sep, "right"))), j)
        for sep, i, j in find_pairs_within_radius(LEFT, RIGHT, 8.0)
    ]
    total_counts = Counter(key for key, _ in pairs)
    same_key_counts = Counter(key for key, j in pairs if key[0] % 3 == j % 3)
    result_df = count_pairs_by_ring(
        left_df, right_df, bin_edges, by=["row_id"], alike="kind"
    )
    assert to_sorted_tuples(result_df) == sorted(
        (*key, n, same_key_counts[key]) for key, n in total_counts.items()
    )


def test_injection_recovery_runs_crowding_search_once(spark, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)

    def scan_catalog(_):
        scan_count.add(1)
        return [(n, float(n), 1.0, n, 5) for n in range(10)]

    rdd = spark.sparkContext.parallelize([0], 1).flatMap(scan_catalog)
    image_df = spark.createDataFrame(
        rdd, "row_id bigint, ra double, decl double, object_id bigint, healpix bigint"
    )
    monkeypatch.setattr(diagnostics, "read_positions", lambda *_: image_df)
    assert sum(row.n_probes for row in injection_recovery(spark, "").collect()) == 90
    # Three scans for crowding (a sample and both join sides), plus two for the match (a sample and one side).
    assert scan_count.value == 5


def test_injection_recovery_handles_null_and_duplicate_ids(spark, tmp_path):
    neighbour_pairs = [
        ((0, 1), (1, 2)),  # distinct objects: crowded
        ((2, 3), (3, 3)),  # duplicate object id
        (
            (4, None),
            (5, None),
        ),  # null object ids: neither a correct nor an incorrect match
        ((6, None), (7, 4)),  # crowded
        (
            (None, 5),
            (8, 6),
        ),  # a row with a null row_id counts towards crowding but yields no probe
    ]
    rows = [
        (*ids, float(ra), 1 + 2 * n * ARCSEC, 5)
        for ra, pair in enumerate(neighbour_pairs)
        for n, ids in enumerate(pair)
    ]
    rows += [(9, 7, 20.0, 1.0, 5)] * 2 + [(10, 8, None, 1.0, 5)]
    result_df = injection_recovery(
        spark, write_tables(tmp_path, image_catalog=rows), offsets_mas=[200]
    )
    mutual_df = result_df.filter("matcher = 'mutual'").drop("matcher", "offset_mas")
    assert to_sorted_tuples(mutual_df) == [(False, 5, 3, 0, 2), (True, 5, 4, 0, 1)]
