"""Tests for HEALPix cells: known values, equal areas, nesting and neighbours."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from skyweave.functions.healpix import (
    NO_CELL,
    cell_count,
    nside_to_order,
    parent_cell,
    max_search_radius_arcsec,
    with_cell,
    with_neighbours,
)
from skyweave.operators.cells import balanced_cells, margin_rows
from tests.sky import (
    FIELD_CENTRES,
    UNUSABLE_POSITIONS,
    catalog,
    find_pairs_within_radius,
    scatter,
    to_sorted_tuples,
)


def random_sky_positions(count):
    rng = np.random.default_rng(0)
    return list(
        zip(
            rng.uniform(0, 360, count).tolist(),
            np.degrees(np.arcsin(rng.uniform(-1, 1, count))).tolist(),
        )
    )


def compute_cells(spark, positions, nside):
    return [
        cell
        for _, cell in to_sorted_tuples(
            with_cell(catalog(spark, positions), nside, "cell"), "row_id", "cell"
        )
    ]


def get_cell_corners(cell, nside):
    """Yield a cell's corners as (ring, index in ring), which is identical for all cells sharing a corner."""
    face, index_in_face = divmod(cell, nside**2)
    x, y = (
        sum(
            (index_in_face >> (2 * bit + axis) & 1) << bit
            for bit in range(nside_to_order(nside))
        )
        for axis in (0, 1)
    )
    for cx, cy in product((x, x + 1), (y, y + 1)):
        ring = (face // 4 + 2) * nside - cx - cy
        width = min(ring, nside, 4 * nside - ring)
        yield ring, ((2 * (face % 4) + (face // 4 != 1)) * width + cx - cy) % (
            8 * width or 1
        )


def test_base_faces_are_numbered_north_to_south_and_eastwards(spark):
    centres = [
        (start + 90.0 * step, decl)
        for start, decl in ((45, 42.0), (0, 0.0), (45, -42.0))
        for step in range(4)
    ]
    assert compute_cells(spark, centres, 1) == list(range(12))


def test_children_are_numbered_south_east_west_north(spark):
    assert compute_cells(
        spark, [(90.0, -20.0), (110.0, 0.0), (70.0, 0.0), (90.0, 20.0)], 2
    ) == [20, 21, 22, 23]


def test_poles_wrapped_ra_and_invalid_positions(spark):
    cells = compute_cells(
        spark,
        [
            (45.0, 90.0),
            (45.0, -90.0),
            (350.0, 7.0),
            (-10.0, 7.0),
            (710.0, 7.0),
            *UNUSABLE_POSITIONS,
        ],
        16,
    )
    assert cells == [255, 2048, *[cells[2]] * 3, *[NO_CELL] * len(UNUSABLE_POSITIONS)]


def test_cells_have_equal_areas(spark):
    counts = np.bincount(compute_cells(spark, random_sky_positions(19_200), 4))
    assert len(counts) == 192
    assert counts.std() == pytest.approx(100**0.5, rel=0.2)


def test_finest_cells_nest_in_coarse_cells(spark):
    df = with_cell(
        with_cell(catalog(spark, random_sky_positions(500)), 2**29, "fine"),
        16,
        "coarse",
    )
    assert df.filter(parent_cell("fine", 2**29, 16) != df.coarse).isEmpty()


@pytest.mark.parametrize("nside", [0, 3, 2**30])
def test_nside_must_be_a_power_of_two(nside):
    with pytest.raises(ValueError, match="power of two"):
        nside_to_order(nside)


@pytest.mark.parametrize("nside", [1, 2, 8])
def test_neighbours_are_the_cells_that_share_a_corner(spark, nside):
    cells_by_corner = defaultdict(list)
    for cell in range(cell_count(nside)):
        for corner in get_cell_corners(cell, nside):
            cells_by_corner[corner].append(cell)
    expected = {
        pair for cells in cells_by_corner.values() for pair in product(cells, cells)
    }
    assert to_sorted_tuples(
        with_neighbours(spark.range(cell_count(nside)), "id", nside, "neighbour")
    ) == sorted(expected)


def test_margins_cover_all_cross_cell_pairs(spark):
    rng = np.random.default_rng(1)
    positions = [
        position
        for centre in FIELD_CENTRES
        for position in scatter(rng, centre, 120, 150)
    ]
    cells = compute_cells(spark, positions, 16)
    margins = set(
        to_sorted_tuples(
            margin_rows(catalog(spark, positions)), "row_id", "margin_cell"
        )
    )
    close_pairs = find_pairs_within_radius(
        positions, positions, max_search_radius_arcsec(2048)
    )
    required_margins = {
        (j, cells[i]) for _, i, j in close_pairs if cells[i] != cells[j]
    }
    assert required_margins and required_margins <= margins
    assert max(Counter(row_id for row_id, _ in margins).values()) == 3


def test_balanced_cells_stop_splitting_at_the_finest_level(spark):
    cells = to_sorted_tuples(
        balanced_cells(
            catalog(spark, random_sky_positions(200) + [(140.0, 15.0)] * 100), parts=10
        )
    )
    assert sum(n_rows for _, _, n_rows in cells) == 300
    assert [(nside, n_rows) for nside, _, n_rows in cells if n_rows > 30] == [
        (2048, 100)
    ]
