"""Compare connected components, grouping and one-to-one matching with brute-force results."""

import numpy as np

from skyweave.operators import assignment, components, linking
from skyweave.operators.assignment import one_to_one
from skyweave.operators.components import connected_components
from skyweave.operators.linking import pairs_of_different_objects, with_groups
from tests.sky import (
    ARCSEC,
    make_edge_case_positions,
    catalog,
    find_pairs_within_radius,
    make_dataframe,
    match_greedily,
    find_connected_components,
    scatter,
    to_sorted_tuples,
)

ID_COLUMNS = ("left_row_id", "right_row_id")


def test_components_span_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 24)
    ids = (np.random.default_rng(0).permutation(700) - 350).tolist()
    edges = [
        (u, v, 30.0, i * ARCSEC)
        for i, (u, v) in enumerate(zip(ids, ids[1:]))
        if i % 300
    ]
    result_df = connected_components(
        make_dataframe(spark, edges, "u bigint, v bigint, ra double, decl double")
    )
    assert to_sorted_tuples(result_df) == sorted(
        find_connected_components(edge[:2] for edge in edges).items()
    )


def test_friends_of_friends(spark, crowding):
    rng = np.random.default_rng(5)
    clustered_positions = [
        position
        for centre in scatter(rng, (20.0, 20.0), 6, 60)
        for position in scatter(rng, centre, 0.15, 4)
    ]
    positions = (
        make_edge_case_positions(1)
        + clustered_positions
        + [(60.0, 0.9 * step * ARCSEC) for step in range(100, 0, -1)]
    )
    expected = find_connected_components(
        (i, j) for _, i, j in find_pairs_within_radius(positions, positions, 1.0)
    )
    sizes = np.bincount(list(expected.values()))
    result_df = with_groups(catalog(spark, positions), 1.0, size="1L")
    assert to_sorted_tuples(result_df, "row_id", "group_id", "size") == sorted(
        (i, g, sizes[g]) for i, g in expected.items()
    )


def test_groups_repeated_detections_without_enumerating_all_pairs(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(links):
        edge_counts.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(linking, "connected_components", connected_components_spy)
    rng = np.random.default_rng(8)
    detections = [
        position
        for source in range(20)
        for position in scatter(rng, (10.0 + source, 20.001), 0.15, 1000)
    ]
    result_df = with_groups(catalog(spark, detections), 1.0)
    assert to_sorted_tuples(result_df, "row_id", "group_id") == [
        (i, i - i % 1000) for i in range(20_000)
    ]
    assert max(edge_counts) < 2 * len(detections)


def test_isolated_rows_form_singleton_groups(spark):
    result_df = with_groups(catalog(spark, [(1.0, 1.0), (2.0, 2.0)]), 1.0, size="1L")
    assert to_sorted_tuples(result_df, "row_id", "group_id", "size") == [
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_pairs_of_different_objects(spark, crowding):
    positions = make_edge_case_positions(3)
    df = catalog(spark, positions).selectExpr(
        "*", "string(greatest(row_id % 7, 3)) AS object_id"
    )
    close_pairs = find_pairs_within_radius(positions, positions, 1.0)
    expected = [
        (i, j) for _, i, j in close_pairs if i < j and max(i % 7, 3) != max(j % 7, 3)
    ]
    assert to_sorted_tuples(pairs_of_different_objects(df, 1.0), *ID_COLUMNS) == sorted(
        expected
    )


def test_one_to_one_equals_greedy_matching(spark, crowding):
    left = make_edge_case_positions(1)
    right = make_edge_case_positions(2)
    result_df = one_to_one(catalog(spark, left), catalog(spark, right))
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == match_greedily(
        find_pairs_within_radius(left, right, 1.0)
    )


def test_one_to_one_resolves_chain_of_dependent_matches(spark):
    declinations = np.cumsum(np.linspace(0.55, 0.95, 300)) * ARCSEC
    chain = [(10.0, float(decl)) for decl in declinations]
    result_df = one_to_one(catalog(spark, chain[::2]), catalog(spark, chain[1::2]))
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == [(i, i) for i in range(150)]


def test_one_to_one_resolves_oversized_component_with_ties(spark, monkeypatch):
    monkeypatch.setattr(assignment, "PAIRS_PER_CONTEST", 12)
    above, below = (10.0, 2**-13), (10.0, -(2**-13))
    left = [(10.0, 0.0)] * 3 + [(50.0, 0.0)]
    right = [above, below, above, above, below, (50.0, 0.0)]
    assert to_sorted_tuples(
        one_to_one(catalog(spark, left), catalog(spark, right)), *ID_COLUMNS
    ) == [(0, 0), (1, 1), (2, 2), (3, 5)]


def test_one_to_one_prunes_duplicate_positions_to_candidate_count(spark):
    left = [(10.0, 0.0)] * 8000
    right = scatter(np.random.default_rng(6), (10.0, 0.0), 0.5, 40)
    result_df = one_to_one(catalog(spark, left), catalog(spark, right))
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == match_greedily(
        find_pairs_within_radius(left, right, 1.0)
    )


def test_one_to_one_converges_quickly_with_many_duplicates_and_candidates(
    spark, monkeypatch
):
    passes = []
    original_accept = assignment._accept_mutual
    monkeypatch.setattr(
        assignment,
        "_accept_mutual",
        lambda *args: passes.append(1) or original_accept(*args),
    )
    right = [(10.0, step * 0.00019 * ARCSEC) for step in range(1, 5001)]
    # The last left row coincides with candidate 2000, so the duplicate rows must skip that candidate.
    result_df = one_to_one(
        catalog(spark, [(10.0, 0.0)] * 6000 + [right[2000]]), catalog(spark, right)
    )
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == [
        *((i, i + (i >= 2000)) for i in range(4999)),
        (6000, 2000),
    ]
    assert len(passes) <= 3
