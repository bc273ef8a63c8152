"""Spatial searches: radius joins, nearest neighbours, cone searches and neighbour counts.

Inputs require ``row_id``, ``ra`` and ``decl``. The left ``row_id`` must be unique; the right one breaks
ties and may be of any orderable type. Rows with invalid positions are ignored. Results contain all input
columns, prefixed with the two ``names``, plus ``sep_arcsec``. Radius bounds are always exclusive.
Every column passes through the join, so drop large columns first and join them back to the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from skyweave.functions.numeric import with_pushdown_barrier, double_sql, is_finite_sql
from skyweave.functions.sky import HALF_TURN_ARCSEC, chord_length, is_valid_position
from skyweave.operators.boxes import BoxLevels
from skyweave.operators.grid import (
    LoadEstimate,
    TileGrid,
    with_tile_node,
    node_sql,
    explode_to_tiles,
    sample_for_density,
)
from skyweave.operators.joins import first_per_key, lookup_join, union_all
from skyweave.operators.patches import PATCH, Patches
from skyweave.operators.sieve import KEYS_PER_WORD, MAX_WORDS, prefilter_by_keys
from skyweave.operators.vectors import (
    SQUARED_CHORD,
    SEP_ARCSEC,
    as_points,
    as_probes,
    assign_rings,
    rename_pair_columns,
    reach_sql,
)
from skyweave.session import run_concurrently
from skyweave.sources.scratch import materialize

MATCH_RADIUS_ARCSEC = 1.0
SIDES = ("left", "right")

# Smaller tiles replicate each left row more often; larger tiles compare it with more right rows.
_RADII_PER_TILE = 3
_FINEST_TILE_ARCSEC = 8.0
_FINEST_CONE_TILE_ARCSEC = 32.0
_CONE_TILE_GROWTH = 16
_CONE_RADIUS = f"coalesce(a_radius_arcsec, {double_sql(MATCH_RADIUS_ARCSEC)})"
_FIRST_LOOK_ARCSEC = 4.0
_BEYOND_ANY_GAP = 5.0


class RadiusSearch:
    """A reusable grid index over a catalog for fixed-radius searches.

    If ``same`` is given, a left row matches only catalog rows with an equal value in that column. Pass the left
    rows as ``expected`` if known, so that skew can be detected: a tile with many left rows is expensive to process
    but small in bytes, so adaptive query execution would not split it. If both sides are large, nearest-neighbour
    searches and counts use :class:`~skyweave.operators.patches.Patches`.
    """

    def __init__(
        self,
        right: DataFrame,
        radius_arcsec: float = MATCH_RADIUS_ARCSEC,
        same: str | None = None,
        expected: DataFrame | None = None,
    ) -> None:
        if not 0 < radius_arcsec < math.inf:
            raise ValueError(
                f"the radius must be positive and finite, got {radius_arcsec}"
            )
        self.radius_arcsec = radius_arcsec
        self._side = double_sql(
            max(
                _RADII_PER_TILE * min(radius_arcsec, HALF_TURN_ARCSEC),
                _FINEST_TILE_ARCSEC,
            )
        )
        self._same = [same] if same else []
        probe_sample = (
            None if expected is None else self._probes(sample_for_density(expected))
        )
        probe_tile_sql = (
            node_sql("a_ra", "a_decl", self._side, *self._keys("a"))
            if expected is right
            else None
        )
        self._grid = TileGrid(
            with_tile_node(as_points(right), self._side, *self._keys("b")),
            probe_sample,
            probe_tile_sql,
        )
        self._patches = Patches(
            self._grid, double_sql(radius_arcsec), self._side, self._same
        )

    @property
    def is_crowded(self) -> bool:
        """Whether the catalog has a region too dense to enumerate its pairs efficiently."""
        return self._grid.is_crowded

    @property
    def load(self) -> LoadEstimate:
        """The grid's estimated point, probe and pair counts."""
        return self._grid.load

    def pairs(self, left: DataFrame, names: Sequence[str] = SIDES) -> DataFrame:
        """See :func:`pairs_within`."""
        pairs = self._grid.pairs(self._probes(left))
        return rename_pair_columns(self._under_radius(pairs), names, "sep_arcsec")

    def nearest(
        self, left: DataFrame, names: Sequence[str] = SIDES, k: int = 1
    ) -> DataFrame:
        """See :func:`nearest`."""
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        matches = []
        if self._patches.pay_off:
            candidates, left = self._patches.meet(left)
            matches.append(
                self._closest(candidates.filter(f"{SQUARED_CHORD} <= reach"), k, *PATCH)
            )
        if left is not None:
            matches.append(
                self._closest(self._grid.nearest_candidates(self._probes(left), k), k)
            )
        return union_all(
            rename_pair_columns(
                df, names, "sep_arcsec", *(["neighbour_no"] if k > 1 else [])
            )
            for df in matches
        )

    def count(
        self,
        left: DataFrame,
        by: Sequence[str] = (),
        inner_edges_arcsec: Sequence[float] = (),
        alike: str | None = None,
    ) -> DataFrame:
        """See :func:`count_pairs_by_ring`; the radius is the outermost edge."""
        edges = [
            chord_length(edge) ** 2 if edge <= HALF_TURN_ARCSEC else _BEYOND_ANY_GAP
            for edge in (*inner_edges_arcsec, self.radius_arcsec)
        ]
        group_cols = [*(f"a_{name}" for name in by), "ring"]
        counts = []
        pair_exprs, extra_cols = (
            ([f"bigint(a_{alike} <=> b_{alike}) AS n_alike"], ["n_alike"])
            if alike
            else ([], [])
        )
        if self._patches.pay_off:
            candidates, left = self._patches.meet(left)
            counts.append(assign_rings(candidates, edges).selectExpr("*", *pair_exprs))
        if alike and self.is_crowded:
            left = materialize(left)
            counts.append(self._alike_in_crowds(left, edges, alike))
        if left is not None:
            counts.append(
                self._grid.ring_counts(self._probes(left), edges, *pair_exprs)
            )
        totals = (
            union_all(df.select(*group_cols, "n", *extra_cols) for df in counts)
            .groupBy(*group_cols)
            .sum("n", *extra_cols)
        )
        return totals.toDF(*by, "ring", "n_pairs", *extra_cols).fillna(0, extra_cols)

    def _alike_in_crowds(
        self, left: DataFrame, edges: Sequence[float], alike: str
    ) -> DataFrame:
        """Count pairs with equal ``alike`` values in dense tiles.

        Dense tiles are counted without generating pairs to compare, so the value is added to the tile key instead.
        """
        dense_points = materialize(self._grid.crowded_points.drop("node"))
        grid = TileGrid(
            with_tile_node(dense_points, self._side, *self._keys("b", alike)),
            self._probes(sample_for_density(left), alike),
        )
        return grid.ring_counts(self._probes(left, alike), edges).withColumns(
            {"n_alike": col("n"), "n": lit(0)}
        )

    def _closest(
        self, candidates: DataFrame, k: int, *partition_cols: str
    ) -> DataFrame:
        window_keys = ", ".join([*partition_cols, "a_row_id"])
        row_number_sql = f"row_number() OVER (PARTITION BY {window_keys} ORDER BY sep_arcsec, b_row_id) AS neighbour_no"
        return (
            self._under_radius(candidates)
            .selectExpr("*", row_number_sql)
            .filter(f"neighbour_no <= {k}")
        )

    def _probes(self, left: DataFrame, *extra_keys: str) -> DataFrame:
        return explode_to_tiles(
            as_probes(left),
            double_sql(self.radius_arcsec),
            self._side,
            *self._keys("a", *extra_keys),
        )

    def _keys(self, prefix: str, *extra_keys: str) -> list[str]:
        return [f"string({prefix}_{name})" for name in (*self._same, *extra_keys)]

    def _under_radius(self, pairs: DataFrame) -> DataFrame:
        with_separation = pairs.selectExpr("*", SEP_ARCSEC)
        return with_separation.filter(f"sep_arcsec < {double_sql(self.radius_arcsec)}")


def nearest(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    names: Sequence[str] = SIDES,
    k: int = 1,
    same: str | None = None,
) -> DataFrame:
    """Match each left row to its ``k`` nearest right rows within the radius, breaking ties by lowest ``row_id``.

    If ``k`` is greater than 1, ``neighbour_no`` holds the 1-based rank. If ``same`` names a non-null column,
    only right rows that equal the left row in that column are considered.
    """
    return RadiusSearch(right, radius_arcsec, same, expected=left).nearest(
        left, names, k
    )


def find_nearest_bidirectional(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    names: Sequence[str] = SIDES,
) -> tuple[DataFrame, DataFrame]:
    """Return the nearest right row for each left row, and the nearest left row for each right row.

    Both directions share a single join unless either side has dense regions.
    """
    spark = left.sparkSession
    left_index, right_index = run_concurrently(
        spark,
        lambda: RadiusSearch(left, radius_arcsec, expected=right),
        lambda: RadiusSearch(right, radius_arcsec, expected=left),
    )
    if left_index.is_crowded or right_index.is_crowded:
        forward, backward = run_concurrently(
            spark,
            lambda: materialize(right_index.nearest(left, names)),
            lambda: materialize(left_index.nearest(right, names[::-1])),
        )
        return forward, backward.select(*forward.columns)
    pairs = materialize(right_index.pairs(left, names))
    left_id, right_id = (f"{name}_row_id" for name in names)
    return (
        first_per_key(pairs, [left_id], f"sep_arcsec, {right_id}"),
        first_per_key(pairs, [right_id], f"sep_arcsec, {left_id}"),
    )


def nearest_anywhere(
    left: DataFrame, right: DataFrame, names: Sequence[str] = SIDES
) -> DataFrame:
    """Match each left row to its nearest right row, with no distance limit.

    A small-radius join first matches the rows that have a true counterpart. Unmatched rows then search a
    bounding-box hierarchy over the entire right catalog, starting from the few dozen largest boxes.
    """
    close_matches, boxes = run_concurrently(
        left.sparkSession,
        lambda: materialize(nearest(left, right, _FIRST_LOOK_ARCSEC, names)),
        lambda: BoxLevels(as_points(right).withColumn("node", lit(0))),
    )
    matched_ids = close_matches.selectExpr(f"{names[0]}_row_id AS row_id")
    unmatched = as_probes(left.join(matched_ids, "row_id", "left_anti"))
    probes = materialize(
        unmatched.withColumns({"node": lit(0), "reach": lit(_BEYOND_ANY_GAP)})
    )
    distant_matches = boxes.nearest(probes, 1).selectExpr("*", SEP_ARCSEC)
    return close_matches.unionByName(
        rename_pair_columns(distant_matches, names, "sep_arcsec")
    )


def nearest_in_cones(
    cones: DataFrame, catalog: DataFrame, names: Sequence[str] = SIDES
) -> DataFrame:
    """Match each cone (see :func:`pairs_in_cones`) to the nearest catalog row inside it.

    A small-radius join resolves narrow cones and those with a true counterpart. Bounding boxes are built only if
    wider cones remain unmatched, and only over the part of the catalog within range of the largest remaining radius.
    """
    cones = cones.withColumn(
        "radius_arcsec", coalesce("radius_arcsec", lit(MATCH_RADIUS_ARCSEC))
    )
    cones = cones.filter(is_valid_position()).filter(
        f"radius_arcsec > 0 AND {is_finite_sql('radius_arcsec')}"
    )
    matches = materialize(nearest(cones, catalog, _FIRST_LOOK_ARCSEC, names))
    matched_ids = matches.selectExpr(f"{names[0]}_row_id AS row_id")
    wide_cones = materialize(
        cones.filter(f"radius_arcsec > {_FIRST_LOOK_ARCSEC}").join(
            matched_ids, "row_id", "left_anti"
        )
    )
    if max_radius := wide_cones.selectExpr("max(radius_arcsec)").first()[0]:
        candidates = materialize(
            filter_to_nearby_tiles(
                catalog, wide_cones, min(max_radius, HALF_TURN_ARCSEC)
            )
        )
        probes = as_probes(wide_cones).selectExpr(
            "*", "0 AS node", f"{reach_sql('a_radius_arcsec')} AS reach"
        )
        distant_matches = BoxLevels(
            as_points(candidates).withColumn("node", lit(0))
        ).nearest(probes, 1)
        matches = matches.unionByName(
            rename_pair_columns(
                distant_matches.selectExpr("*", SEP_ARCSEC), names, "sep_arcsec"
            )
        )
    return matches.filter(f"sep_arcsec < {names[0]}_radius_arcsec")


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    names: Sequence[str] = SIDES,
    same: str | None = None,
) -> DataFrame:
    """Return every left-right pair within the radius exactly once."""
    return RadiusSearch(right, radius_arcsec, same, expected=left).pairs(left, names)


def pairs_in_cones(
    cones: DataFrame, catalog: DataFrame, names: Sequence[str] = SIDES
) -> DataFrame:
    """Match each cone to all catalog rows inside it. Each cone has its own ``radius_arcsec``, of any size.

    A null radius defaults to ``MATCH_RADIUS_ARCSEC``; a non-finite or non-positive radius matches nothing.
    Each cone uses a grid level suited to its radius, and the catalog is replicated to every level in use.
    There are at most five levels, since the tile size grows by a factor of 16 per level.
    """
    grid, probes = _build_cone_grids(cones, catalog)
    return rename_pair_columns(
        _filter_within_cones(grid.pairs(probes)), names, "sep_arcsec"
    )


def find_groups_in_cones(
    cones: DataFrame,
    catalog: DataFrame,
    by: Sequence[str],
    names: Sequence[str] = SIDES,
) -> DataFrame:
    """Return one row per cone (see :func:`pairs_in_cones`) and distinct value of the catalog columns ``by`` inside it.

    In dense regions, only rows near a cone's boundary are checked individually.
    """
    grid, probes = _build_cone_grids(cones, catalog)
    group_cols = [f"b_{name}" for name in by]
    matches = _filter_within_cones(grid.witnesses(probes, group_cols))
    return rename_pair_columns(
        matches.select(*(f"`a_{name}`" for name in cones.columns), *group_cols), names
    ).distinct()


def _build_cone_grids(
    cones: DataFrame, catalog: DataFrame
) -> tuple[TileGrid, DataFrame]:
    """Return the catalog indexed at every grid level in use, and the cones as probes at their respective levels."""
    radius_sql = _CONE_RADIUS
    min_side_sql = double_sql(_FINEST_CONE_TILE_ARCSEC)
    level_sql = f"greatest(int(ceil(log({_CONE_TILE_GROWTH}, least({radius_sql}, {HALF_TURN_ARCSEC}) / 2 / {min_side_sql}))), 0)"
    side_sql = f"({min_side_sql} * pow({_CONE_TILE_GROWTH}, level))"
    probes = as_probes(cones).filter(
        f"{radius_sql} > 0 AND {is_finite_sql(radius_sql)}"
    )
    probes = probes.selectExpr("*", f"{level_sql} AS level")
    levels = probes.selectExpr("collect_set(level)").first()[0] or [0]
    points = as_points(catalog).selectExpr(
        "*", f"explode(array({', '.join(map(str, levels))})) AS level"
    )
    grid = TileGrid(
        with_tile_node(points, side_sql).drop("level"),
        explode_to_tiles(sample_for_density(probes), radius_sql, side_sql),
    )
    return grid, explode_to_tiles(probes, radius_sql, side_sql)


def _filter_within_cones(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("*", SEP_ARCSEC).filter(f"sep_arcsec < {_CONE_RADIUS}")


def count_pairs_by_ring(
    left: DataFrame,
    right: DataFrame,
    edges_arcsec: Sequence[float],
    by: Sequence[str] = (),
    same: str | None = None,
    alike: str | None = None,
) -> DataFrame:
    """Count pairs per separation bin (ring), grouped by the left columns ``by``, without materializing the pairs.

    Edges must be ascending. Ring 0 covers ``[0, edge 0)`` and ring i covers ``[edge i - 1, edge i)``.
    The result has ``ring`` and ``n_pairs`` for each non-empty ring. If ``alike`` is given, it also has
    ``n_alike``: the number of those pairs that match on that column, using null-safe equality.
    """
    return RadiusSearch(right, edges_arcsec[-1], same, expected=left).count(
        left, by, edges_arcsec[:-1], alike
    )


def filter_to_nearby_tiles(
    rows: DataFrame,
    targets: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    tile_arcsec: float = 1800.0,
) -> DataFrame:
    """Filter ``rows`` to the tiles that come within the radius of any row in ``targets``.

    This generates no pairs and never drops a row within the radius of a target. Tiles are prefiltered at
    scan time, with a false positive rate below 1% for rows that are ``2 * (tile_arcsec + radius_arcsec)``
    from every target. An exact semi-join follows only if the tile count exceeds the prefilter's capacity.
    The full sky has 165,000 tiles at the default size.
    """
    side_sql = double_sql(max(tile_arcsec, _RADII_PER_TILE * radius_arcsec))
    target_tiles = materialize(
        explode_to_tiles(as_probes(targets), double_sql(radius_arcsec), side_sql)
        .select("node")
        .distinct()
    )
    tiled_rows = rows.filter(is_valid_position()).withColumn(
        "_node", with_pushdown_barrier(expr(node_sql("ra", "decl", side_sql)))
    )
    filtered = prefilter_by_keys(tiled_rows, target_tiles.toDF("_node"), hashed=True)
    if target_tiles.count() > KEYS_PER_WORD * MAX_WORDS:
        filtered = lookup_join(
            filtered, target_tiles.toDF("_node"), ["_node"], "left_semi"
        )
    return filtered.drop("_node")
