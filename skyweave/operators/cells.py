"""Operators built on HEALPix cells: margins, cell-based cross-matching, and balanced partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from skyweave.functions.healpix import (
    INDEX_NSIDE,
    PARTITION_NSIDE,
    is_on_parent_border,
    nside_to_order,
    parent_cell,
    max_search_radius_arcsec,
    with_cell,
    with_neighbours,
)
from skyweave.functions.numeric import with_pushdown_barrier, double_sql
from skyweave.functions.sky import is_valid_position
from skyweave.operators.grid import TileGrid, sample_for_density
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, SIDES
from skyweave.operators.vectors import (
    SEP_ARCSEC,
    as_points,
    as_probes,
    rename_pair_columns,
    reach_sql,
)
from skyweave.sources.scratch import materialize


def with_index_cells(df: DataFrame, nside: int = INDEX_NSIDE) -> DataFrame:
    """Add ``healpix``, the position's cell at ``nside``, and ``partition_cell``, its storage partition."""
    partition_cell = parent_cell("healpix", nside, min(nside, PARTITION_NSIDE))
    return with_cell(df, nside, "healpix").withColumn("partition_cell", partition_cell)


def with_enclosing_cells(
    df: DataFrame, cell_col: str, nside: int, nsides: Sequence[int]
) -> DataFrame:
    """Explode each row over ``nsides``, adding the ``nside`` and the enclosing ``cell`` at that resolution."""
    level_structs = (
        f"struct({coarse_nside} AS nside, shiftright({cell_col}, {2 * (nside_to_order(nside) - nside_to_order(coarse_nside))}) AS cell)"
        for coarse_nside in nsides
    )
    return df.selectExpr(
        f"inline(array({', '.join(level_structs)}))", *df.drop(cell_col).columns
    )


def margin_rows(
    df: DataFrame, nside: int = PARTITION_NSIDE, fine_nside: int = INDEX_NSIDE
) -> DataFrame:
    """Replicate each row to every other cell adjacent to its ``fine_cell``, as ``margin_cell``.

    A cell plus its margin contains all neighbours of the cell's rows within ``max_search_radius_arcsec(fine_nside)``.
    """
    indexed = with_cell(df.filter(is_valid_position()), fine_nside, "fine_cell")
    border_rows = (
        indexed.withColumn("fine_cell", with_pushdown_barrier(col("fine_cell")))
        .filter(is_on_parent_border("fine_cell", fine_nside, nside))
        .withColumn("home_cell", parent_cell("fine_cell", fine_nside, nside))
    )
    return (
        with_neighbours(border_rows, "fine_cell", fine_nside, "touched")
        .withColumn(
            "margin_cell",
            with_pushdown_barrier(parent_cell("touched", fine_nside, nside)),
        )
        .filter("margin_cell <> home_cell")
        .drop("touched")
        .dropDuplicates(["row_id", "margin_cell"])
    )


def pairs_by_cells(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    names: Sequence[str] = SIDES,
    nside: int = INDEX_NSIDE,
) -> DataFrame:
    """Return all pairs within the radius, for inputs that already have a ``healpix`` column at ``nside``.

    Each left row is joined on its own cell and the neighbouring cells. The result is the same as ``pairs_within``.
    """
    if not 0 < radius_arcsec <= max_search_radius_arcsec(nside):
        raise ValueError(
            f"cells at nside {nside} serve radii up to {max_search_radius_arcsec(nside):.3g} arcsec"
        )
    reach_expr = f"{reach_sql(double_sql(radius_arcsec))} AS reach"
    probes = with_neighbours(
        as_probes(left).selectExpr("*", reach_expr), "a_healpix", nside, "node"
    )
    grid = TileGrid(
        as_points(right).selectExpr("*", "bigint(b_healpix) AS node"),
        sample_for_density(probes),
    )
    pairs = grid.pairs(probes).selectExpr("*", SEP_ARCSEC)
    return rename_pair_columns(
        pairs.filter(f"sep_arcsec < {double_sql(radius_arcsec)}"), names, "sep_arcsec"
    )


def balanced_cells(
    df: DataFrame, parts: int = 200, max_nside: int = INDEX_NSIDE
) -> DataFrame:
    """Return cells of mixed ``nside`` that cover the rows, each with at most ``1 / parts`` of them if possible.

    A cell is split while it exceeds that fraction. All levels are counted in a single pass; a cell is
    returned if its parent is split and it is not.
    """
    finest_counts = (
        with_cell(df.filter(is_valid_position()), max_nside, "finest")
        .groupBy("finest")
        .count()
    )
    nsides = [2**order for order in range(nside_to_order(max_nside) + 1)]
    counts = materialize(
        with_enclosing_cells(finest_counts, "finest", max_nside, nsides)
        .groupBy("nside", "cell")
        .agg(expr("sum(count) AS n_rows"))
    )
    total_rows = counts.filter("nside = 1").selectExpr("nvl(sum(n_rows), 0)").first()[0]
    is_split = f"n_rows * {parts} > {total_rows} AND nside < {max_nside}"
    # Fewer than ``parts`` cells per level can exceed the threshold, so their children are safe to broadcast.
    children = counts.filter(is_split).selectExpr(
        "2 * nside AS nside", "explode(sequence(4 * cell, 4 * cell + 3)) AS cell"
    )
    unsplit_cells = counts.filter(f"NOT ({is_split})")
    return unsplit_cells.filter("nside = 1").unionByName(
        unsplit_cells.join(broadcast(children), ["nside", "cell"])
    )
