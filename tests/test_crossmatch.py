"""Test cross-match rules, the merged schema and the aligned dataset on handwritten cases."""

import pytest

from skyweave import CrossMatch
from skyweave.functions.payloads import as_column_vector
from skyweave.functions.sky import separation, spherical_midpoint
from skyweave.operators.crossmatch import merged_schema
from tests.sky import ARCSEC, make_dataframe, to_sorted_tuples

COORDINATES_SCHEMA = (
    "row_id bigint, object_id string, ra double, decl double, healpix bigint"
)


def make_crossmatch(spark, left_rows, right_rows):
    return CrossMatch(
        make_dataframe(spark, left_rows, COORDINATES_SCHEMA),
        make_dataframe(spark, right_rows, COORDINATES_SCHEMA),
    )


def test_no_match_when_nearest_neighbour_is_across_cell_boundary(spark):
    match = make_crossmatch(
        spark,
        [(1, "a", 10.0, 0.0, 5)],
        [(1, "near", 10.0, 0.2 * ARCSEC, 6), (2, "far", 10.0, -0.5 * ARCSEC, 5)],
    )
    assert match.catalog().isEmpty()
    assert to_sorted_tuples(
        match.totals(), "n_initial", "n_lost_at_borders", "n_final"
    ) == [(1, 1, 0)]


def test_right_row_matches_multiple_left_rows_with_same_object_id(spark):
    match = make_crossmatch(
        spark,
        [(1, "a", 10.0, 0.0, 5), (2, "a", 10.0, 0.0, 5)],
        [(7, "x", 10.0, 0.0, 5)],
    )
    assert to_sorted_tuples(match.pairs, "left_row_id", "right_row_id") == [
        (1, 7),
        (2, 7),
    ]


def test_midpoint_defaults_to_arithmetic_mean_and_can_be_overridden(spark):
    match = make_crossmatch(
        spark, [(1, "a", 359.99995, 0.0, 5)], [(1, "x", 0.00015, 0.0, 5)]
    )
    assert match.catalog().first().ra == pytest.approx(180.00005)
    assert match.catalog(midpoint=spherical_midpoint).first().ra == pytest.approx(
        0.00005
    )


@pytest.fixture
def clashing(spark):
    left_df = make_dataframe(
        spark,
        [(1, "a", 1.0, 1.0, 5, 0.5, "only left")],
        f"{COORDINATES_SCHEMA}, Z double, `my.note` string",
    )
    right_df = make_dataframe(
        spark,
        [(2, "x", 1.0, 1.0, 5, [1.0], None)],
        f"{COORDINATES_SCHEMA}, pixels array<float>, z float",
    )
    return CrossMatch(left_df, right_df, ("one", "two"))


def test_right_survey_takes_precedence_on_case_insensitive_column_conflict(clashing):
    merged_df = clashing.merged()
    assert to_sorted_tuples(merged_df) == [
        (2, "x", 1.0, 1.0, 5, None, "only left", [1.0])
    ]
    assert merged_df.schema == merged_schema(
        clashing.left.schema, clashing.right.schema
    )
    assert merged_df.dtypes[5] == ("z", "float")


def test_catalog_prefixes_only_shared_columns_and_supports_column_selection(clashing):
    match_columns = ["sep_arcsec", "object_id", "ra", "decl", "healpix"]
    assert {"one_Z", "two_z", "my.note", "pixels"} < set(clashing.catalog().columns)
    assert clashing.catalog(["ra", "pixels"]).columns == [
        "one_ra",
        "two_ra",
        "pixels",
        *match_columns,
    ]
    with pytest.raises(ValueError, match="neither survey has typo"):
        clashing.catalog(["typo"])


def test_separation_from_small_angles_to_antipodes(spark):
    endpoints = [
        (359.9999, 0.0, 0.0001, 0.0),
        (0.0, 89.9999, 180.0, 89.9999),
        (10.0, 0.0, 190.0, 0.0),
    ]
    df = make_dataframe(
        spark,
        [*endpoints, (0.0, 91.0, 0.0, 0.0)],
        "ra1 double, decl1 double, ra2 double, decl2 double",
    )
    actual = [angle for (angle,) in df.select(separation(*df.columns)).collect()]
    assert actual == [
        pytest.approx(0.72),
        pytest.approx(0.72),
        pytest.approx(648_000),
        None,
    ]


def test_converts_array_to_column_vector(spark):
    assert spark.sql("SELECT array(1, NULL) AS flux").select(
        as_column_vector("flux")
    ).first()[0] == [[1], [None]]
