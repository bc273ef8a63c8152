"""Compare spatial searches with brute-force results in sparse and crowded fields."""

from collections import Counter

import numpy as np
import pytest

from skyweave.functions.healpix import with_cell
from skyweave.operators import boxes
from skyweave.operators.cells import pairs_by_cells
from skyweave.operators.neighbours import (
    RadiusSearch,
    count_pairs_by_ring,
    find_groups_in_cones,
    filter_to_nearby_tiles,
    nearest,
    nearest_anywhere,
    find_nearest_bidirectional,
    pairs_in_cones,
    pairs_within,
)
from skyweave.operators.vectors import as_points, as_probes, reach_sql
from tests.sky import (
    ARCSEC,
    FIELD_CENTRES,
    make_edge_case_positions,
    catalog,
    find_pairs_within_radius,
    make_dataframe,
    scatter,
    pairwise_separations,
    to_sorted_tuples,
)

LEFT = make_edge_case_positions(1)
RIGHT = make_edge_case_positions(2)
ID_COLUMNS = ("left_row_id", "right_row_id")


def find_k_nearest(left, right, radius, k=1):
    """Return (left index, right index, 1-based rank) for each left position's ``k`` nearest neighbours within ``radius``."""
    counts, neighbours = Counter(), []
    for _, i, j in find_pairs_within_radius(left, right, radius):
        counts[i] += 1
        if counts[i] <= k:
            neighbours.append((i, j, counts[i]))
    return sorted(neighbours)


def test_is_crowded_matches_crowding_fixture(spark, crowding):
    assert RadiusSearch(catalog(spark, RIGHT)).is_crowded == (crowding == "crowded")


def test_pairs_within_finds_each_pair_once(spark, crowding):
    actual = to_sorted_tuples(
        pairs_within(catalog(spark, LEFT), catalog(spark, RIGHT), 1.5),
        *ID_COLUMNS,
        "sep_arcsec",
    )
    expected = sorted(
        (i, j, sep) for sep, i, j in find_pairs_within_radius(LEFT, RIGHT, 1.5)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-8)


@pytest.mark.parametrize("radius", [0.01, 400_000.0, 1e9])
def test_pairs_within_handles_extreme_radii(spark, radius):
    result_df = pairs_within(catalog(spark, LEFT[:40]), catalog(spark, LEFT), radius)
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == sorted(
        (i, j) for _, i, j in find_pairs_within_radius(LEFT[:40], LEFT, radius)
    )


@pytest.mark.parametrize("radius", [0, -1, float("nan"), float("inf")])
def test_invalid_radius_raises(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        nearest(catalog(spark, LEFT), catalog(spark, RIGHT), radius)


@pytest.mark.parametrize("names", [("deep", "deep"), ("deep", "wide-22.5")])
def test_names_must_be_distinct_valid_column_prefixes(spark, names):
    with pytest.raises(ValueError, match="two different names"):
        nearest(catalog(spark, LEFT), catalog(spark, RIGHT), names=names)


def test_k_nearest_breaks_ties_by_row_id(spark, crowding):
    result_df = nearest(catalog(spark, LEFT), catalog(spark, RIGHT), 4.0, k=3)
    assert to_sorted_tuples(result_df, *ID_COLUMNS, "neighbour_no") == find_k_nearest(
        LEFT, RIGHT, 4.0, k=3
    )


def test_nearest_in_both_directions(spark, crowding):
    forward_df, backward_df = find_nearest_bidirectional(
        catalog(spark, LEFT), catalog(spark, RIGHT)
    )
    assert to_sorted_tuples(forward_df, *ID_COLUMNS) == [
        (i, j) for i, j, _ in find_k_nearest(LEFT, RIGHT, 1.0)
    ]
    assert to_sorted_tuples(backward_df, *ID_COLUMNS[::-1]) == [
        (j, i) for j, i, _ in find_k_nearest(RIGHT, LEFT, 1.0)
    ]


def test_radius_is_exclusive(spark):
    left_df = catalog(spark, [(10.0, 20.0)])
    right_df = catalog(spark, [(10.0, 20.0 + 0.7 * ARCSEC)])
    sep = nearest(left_df, right_df).first().sep_arcsec
    assert nearest(left_df, right_df, sep).isEmpty()
    assert not nearest(left_df, right_df, float(np.nextafter(sep, 1))).isEmpty()


def test_ra_wraps_modulo_360_and_preserves_ties(spark):
    right_df = catalog(spark, [(719.5, 3.0), (-0.5, 3.0), (359.5, 3.0)])
    result_df = nearest(catalog(spark, [(359.5001, 3.0)]), right_df, k=3)
    assert to_sorted_tuples(result_df, "neighbour_no", "right_row_id") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_same_option_restricts_candidates_to_equal_keys(spark):
    schema = "row_id bigint, ra double, decl double, healpix {}"
    left_df = make_dataframe(spark, [(0, 5.0, 5.0, 7)], schema.format("bigint"))
    right_df = make_dataframe(
        spark, [(0, 5.0, 5.0, 8), (1, 5.0, 5.0001, 7)], schema.format("int")
    )
    assert to_sorted_tuples(
        nearest(left_df, right_df, same="healpix"), *ID_COLUMNS
    ) == [(0, 1)]


def test_nearest_anywhere_searches_full_sky(spark, monkeypatch):
    monkeypatch.setattr(boxes, "POINTS_PER_BOX", 4)
    monkeypatch.setattr(boxes, "BOXES_PER_PARENT", 4)
    rng = np.random.default_rng(3)
    left = LEFT + scatter(rng, (50.0, 10.0), 400_000, 60) + [(320.0, -15.0)]
    right = RIGHT + scatter(rng, FIELD_CENTRES[0], 5000, 200)
    result_df = nearest_anywhere(catalog(spark, left), catalog(spark, right))
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == [
        (i, j) for i, j, _ in find_k_nearest(left, right, 1e9)
    ]


def test_nearest_anywhere_matches_antipode(spark):
    result_df = nearest_anywhere(
        catalog(spark, [(0.0, 90.0)]), catalog(spark, [(0.0, -90.0)])
    )
    assert result_df.first().sep_arcsec == pytest.approx(648_000)


def test_side_without_valid_positions_yields_no_pairs(spark):
    df = catalog(spark, LEFT)
    null_position_df = catalog(spark, [(None, None)])
    assert nearest(null_position_df, df).isEmpty()
    assert nearest_anywhere(df, null_position_df).isEmpty()


def test_cone_search_uses_per_row_radius(spark, crowding):
    radii = [
        None,
        0.3,
        2.0,
        63.9,
        64.1,
        1500.0,
        3e5,
        1e300,
        0.0,
        -1.0,
        float("nan"),
        float("inf"),
    ] * 4
    cones = [(i, *LEFT[i], radius) for i, radius in enumerate(radii)]
    result_df = pairs_in_cones(
        make_dataframe(
            spark, cones, "row_id bigint, ra double, decl double, radius_arcsec double"
        ),
        catalog(spark, RIGHT),
    )
    effective_radii = np.nan_to_num(
        [[1.0 if radius is None else radius] for radius in radii], posinf=0
    )
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == sorted(
        (i, j)
        for _, i, j in find_pairs_within_radius(
            LEFT[: len(radii)], RIGHT, effective_radii
        )
    )


def test_cone_search_returns_each_group_once_per_cone(spark, crowding):
    radii = [0.3, 0.7, 1.0, 2.0, 5.0, 64.1, 3e5, 1e300] * 12
    schema = "row_id bigint, ra double, decl double, radius_arcsec double"
    cones_df = make_dataframe(
        spark, [(i, *LEFT[i], radius) for i, radius in enumerate(radii)], schema
    )
    df = catalog(spark, RIGHT).selectExpr(
        "*", "if(row_id % 3 = 0, NULL, row_id % 40) AS shelf"
    )
    actual = to_sorted_tuples(
        find_groups_in_cones(cones_df, df, ["shelf"]), "left_row_id", "right_shelf"
    )
    pairs = find_pairs_within_radius(
        LEFT[: len(radii)], RIGHT, np.array(radii)[:, None]
    )
    assert Counter(actual) == Counter(
        {(i, j % 40 if j % 3 else None) for _, i, j in pairs}
    )


def test_boxes_fully_within_radius_return_one_point_per_group(spark):
    cluster_df = spark.range(20_000).selectExpr(
        "id AS row_id", "10 + id / 1e8 AS ra", "10D AS decl", "id % 2 AS shelf"
    )
    levels = boxes.BoxLevels(as_points(cluster_df).selectExpr("*", "0 AS node"))
    probe_df = as_probes(catalog(spark, [(10.0, 10.0)])).selectExpr(
        "*", "0 AS node", f"{reach_sql('5D')} AS reach"
    )
    assert to_sorted_tuples(
        levels.witnesses(probe_df, ["b_shelf"]).groupBy("b_shelf").count()
    ) == [(0, 5), (1, 5)]


def test_ring_counts_match_brute_force(spark, crowding):
    bin_edges = [0.25, 1.0, 2.0, 8.0]
    result_df = count_pairs_by_ring(
        catalog(spark, LEFT), catalog(spark, RIGHT), bin_edges, by=["row_id"]
    )
    expected = Counter(
        (i, int(np.searchsorted(bin_edges, sep, "right")))
        for sep, i, _ in find_pairs_within_radius(LEFT, RIGHT, 8.0)
    )
    assert to_sorted_tuples(result_df) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_tile_prefilter_keeps_all_candidates_and_drops_distant_rows(spark):
    positions = RIGHT + scatter(np.random.default_rng(4), FIELD_CENTRES[1], 15, 300)
    retained_ids = {
        row_id
        for row_id, *_ in to_sorted_tuples(
            filter_to_nearby_tiles(
                catalog(spark, positions), catalog(spark, LEFT), 1.0, 4.0
            )
        )
    }
    min_separation = pairwise_separations(positions, LEFT).min(axis=1)
    assert (
        set(np.flatnonzero(min_separation < 1))
        <= retained_ids
        <= set(np.flatnonzero(min_separation < 10))
    )


def test_pairs_by_cells_matches_brute_force_and_enforces_max_radius(spark):
    left_df, right_df = (
        with_cell(catalog(spark, side), 65536, "healpix") for side in (LEFT, RIGHT)
    )
    result_df = pairs_by_cells(left_df, right_df, 1.6, nside=65536)
    assert to_sorted_tuples(result_df, *ID_COLUMNS) == sorted(
        (i, j) for _, i, j in find_pairs_within_radius(LEFT, RIGHT, 1.6)
    )
    with pytest.raises(ValueError, match="radii up to"):
        pairs_by_cells(left_df, right_df, 2.0, nside=65536)
