"""Catalog self-matching: close pairs of different objects and friends-of-friends grouping."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.functions.numeric import double_sql
from skyweave.functions.sky import HALF_TURN_ARCSEC, is_valid_position
from skyweave.operators.boxes import BoxLevels
from skyweave.operators.components import connected_components
from skyweave.operators.grid import MAX_TILE_SPAN, tile_sql
from skyweave.operators.joins import first_per_key, lookup_join
from skyweave.operators.neighbours import SIDES, RadiusSearch, pairs_within
from skyweave.operators.vectors import SEP_ARCSEC, as_points, as_probes, reach_sql
from skyweave.sources.scratch import materialize

# Enumerating all edges is the fastest way to build groups only when the total or per-row edge count is low.
FEW_LINKS = 2_000_000
FEW_LINKS_PER_ROW = 8


def pairs_of_different_objects(
    rows: DataFrame, radius_arcsec: float, names: Sequence[str] = SIDES
) -> DataFrame:
    """Return pairs of rows within the radius that differ in ``object_id``, with the lower ``row_id`` first.

    In a dense catalog, pairwise comparisons within an object are avoided. Each row is first matched to
    nearby cliques of other objects, and then compared only with the members of those cliques.
    """
    left_name, right_name = names
    search = RadiusSearch(rows, radius_arcsec)
    if not search.is_crowded:
        pairs = search.pairs(rows, names).filter(
            f"{left_name}_object_id <> {right_name}_object_id"
        )
    else:
        clique_key_sql = (
            f"concat({_clique_id_sql(radius_arcsec)}, '/', object_id) AS huddle"
        )
        members = rows.filter(is_valid_position()).selectExpr("*", clique_key_sql)
        representatives = materialize(first_per_key(members, ["huddle"]))
        candidates = materialize(
            _explode_to_nearby_cliques(
                rows, representatives, radius_arcsec, "object_id"
            )
        )
        pairs = pairs_within(candidates, members, radius_arcsec, names, same="huddle")
        pairs = pairs.drop(f"{left_name}_huddle", f"{right_name}_huddle")
    return pairs.filter(f"{left_name}_row_id < {right_name}_row_id")


def with_groups(rows: DataFrame, link_arcsec: float, **sum_exprs: str) -> DataFrame:
    """Return rows with valid positions, adding ``group_id``: the lowest ``row_id`` in their connected component.

    Two rows are linked if they are less than ``link_arcsec`` apart (friends-of-friends). Each entry in
    ``sum_exprs`` is an SQL expression over ``row_id`` and adds a column holding its sum over the group.
    """
    rows = rows.filter(is_valid_position())
    positions = rows.select("row_id", "ra", "decl")
    search = RadiusSearch(positions, link_arcsec)
    if search.is_crowded or search.load.n_pairs > max(
        FEW_LINKS, FEW_LINKS_PER_ROW * search.load.n_points
    ):
        return _join_group_labels(
            rows, _link_dense_regions(positions, link_arcsec), **sum_exprs
        )
    return _join_group_labels(
        rows, _pairs_to_edges(search.pairs(positions)), **sum_exprs
    )


def _link_dense_regions(positions: DataFrame, link_arcsec: float) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full graph.

    A clique is fully connected, so each member needs only an edge to the clique's representative. Edges
    between representatives provide most of the remaining connectivity. Missing edges are found by a
    nearest-neighbour search from each row into the nearby cliques it is not yet connected to.
    """
    members = materialize(
        positions.selectExpr("*", f"{_clique_id_sql(link_arcsec)} AS huddle")
    )
    representatives = materialize(first_per_key(members, ["huddle"]))
    with_representative = members.join(
        representatives.selectExpr("huddle", "row_id AS v"), "huddle"
    )
    edges = materialize(
        with_representative.selectExpr("row_id AS u", "v", "ra", "decl")
        .filter("u <> v")
        .unionByName(
            _pairs_to_edges(pairs_within(representatives, representatives, link_arcsec))
        )
    )
    labelled = materialize(_join_group_labels(members, edges))
    other_members = members.join(representatives, "row_id", "left_anti")
    multi_row_cliques = labelled.join(representatives, "row_id", "left_semi").join(
        other_members.select("huddle").distinct(), "huddle"
    )
    candidates = materialize(
        _explode_to_nearby_cliques(
            labelled.drop("huddle"),
            materialize(multi_row_cliques),
            link_arcsec,
            "group_id",
        )
    )
    probes = as_probes(candidates).selectExpr(
        "*", "a_huddle AS node", f"{reach_sql(double_sql(link_arcsec))} AS reach"
    )
    boxes = BoxLevels(as_points(other_members).withColumnRenamed("b_huddle", "node"))
    missing_pairs = (
        boxes.nearest(probes, 1)
        .selectExpr("*", SEP_ARCSEC)
        .filter(f"sep_arcsec < {double_sql(link_arcsec)}")
    )
    return edges.unionByName(
        missing_pairs.selectExpr(
            "a_row_id AS u", "b_row_id AS v", "a_ra AS ra", "a_decl AS decl"
        )
    )


def _clique_id_sql(radius_arcsec: float) -> str:
    """Return SQL for a row's clique id. A *clique* is a tile so small that any two rows in it are within the radius."""
    tile_arcsec = radius_arcsec / MAX_TILE_SPAN
    zone, tile = tile_sql("ra", "decl", double_sql(tile_arcsec))
    return f"({zone} * {math.ceil(2 * HALF_TURN_ARCSEC / tile_arcsec)} + {tile})"


def _explode_to_nearby_cliques(
    rows: DataFrame, representatives: DataFrame, radius_arcsec: float, label_col: str
) -> DataFrame:
    """Replicate each row per clique (``huddle``) that differs in ``label_col`` and may have a member within the radius."""
    pairs = pairs_within(rows, representatives, 2 * radius_arcsec).filter(
        f"left_{label_col} <> right_{label_col}"
    )
    return pairs.selectExpr(
        *(f"`left_{name}` AS `{name}`" for name in rows.columns),
        "right_huddle AS huddle",
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter("left_row_id < right_row_id").selectExpr(
        "left_row_id AS u", "right_row_id AS v", "left_ra AS ra", "left_decl AS decl"
    )


def _join_group_labels(
    rows: DataFrame, edges: DataFrame, **sum_exprs: str
) -> DataFrame:
    """Add ``group_id`` and group sums to ``rows``. Most rows have no edges, so sums are computed before the join."""
    labels = connected_components(edges).toDF("row_id", "group_id")
    if sum_exprs:
        sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
        labels = lookup_join(
            labels, labels.groupBy("group_id").agg(*sums), ["group_id"]
        )
    singleton_defaults = {"group_id": "row_id", **sum_exprs}
    return rows.join(labels, "row_id", "left").withColumns(
        {
            name: F.expr(f"coalesce({name}, {expr})")
            for name, expr in singleton_defaults.items()
        }
    )
