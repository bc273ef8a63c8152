"""Spatial join implemented as an equi-join on small, nearly square tiles (after Gray et al. 2006, arXiv:cs/0701171).

The sky is divided into declination zones, and each zone into as many tiles as fit around it. Each point belongs
to one tile. Each probe is replicated to the few tiles that its search radius overlaps, so every pair is produced
exactly once, even across tile boundaries. The join key, ``node``, is a hash of the tile ID; false candidates from
hash collisions are removed by the distance filter. Angles are SQL expressions in arcseconds, so they can vary
by row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.sky import HALF_TURN_ARCSEC, wrapped_ra_sql
from skyweave.operators.boxes import BoxLevels
from skyweave.operators.joins import lookup_join, quoted_columns, union_all
from skyweave.operators.vectors import SQUARED_CHORD, assign_rings, reach_sql
from skyweave.sources.scratch import materialize

MAX_TILE_SPAN = 1.75
CROWDED_ROWS = 3000
_SAMPLED_ROWS_PER_CROWD = 30


def tile_sql(ra: str, decl: str, tile_size: str) -> tuple[str, str]:
    """Return SQL expressions for a position's zone and its tile index within that zone.

    Every tile spans less than ``MAX_TILE_SPAN`` times ``tile_size``, even at the poles.
    """
    zone = _zone_sql(decl, tile_size)
    return (
        zone,
        f"floor({wrapped_ra_sql(ra)} / 360 * {_tiles_per_zone_sql(zone, tile_size)})",
    )


def node_sql(ra: str, decl: str, tile_size: str, *keys: str) -> str:
    """Return SQL for a position's join key: a hash of ``tile_size``, its tile and any additional ``keys``."""
    return f"xxhash64({', '.join([tile_size, *tile_sql(ra, decl, tile_size), *keys])})"


def with_tile_node(points: DataFrame, tile_size: str, *keys: str) -> DataFrame:
    """Add the ``node`` join key to each point; see :func:`node_sql`."""
    return points.selectExpr(
        "*", f"{node_sql('b_ra', 'b_decl', tile_size, *keys)} AS node"
    )


def explode_to_tiles(
    probes: DataFrame, radius: str, tile_size: str, *keys: str
) -> DataFrame:
    """Add ``reach`` and explode each probe to one row per ``node`` that may contain a point within ``radius``.

    Both ``reach`` and the tile range are padded by more than any rounding error.
    """
    height = f"(least({radius}, {HALF_TURN_ARCSEC}) / 3600 + 1e-11)"
    width = f"least({height} / cos(radians(least(abs(a_decl) + {height}, 90))), 180)"
    south = _zone_sql(f"greatest(a_decl - {height}, -90)", tile_size)
    north = _zone_sql(f"least(a_decl + {height}, 90)", tile_size)
    west, east = (f"floor((centre {sign} width) / 360 * around)" for sign in "-+")
    return (
        probes.selectExpr(
            "*", f"{wrapped_ra_sql('a_ra')} AS centre", f"{width} AS width"
        )
        .selectExpr("*", f"explode(sequence({south}, {north})) AS zone")
        .selectExpr("*", f"{_tiles_per_zone_sql('zone', tile_size)} AS around")
        .selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + around - 1))) AS tile",
        )
        .selectExpr(
            *quoted_columns(probes),
            f"{reach_sql(radius)} AS reach",
            f"xxhash64({', '.join([tile_size, 'zone', 'pmod(tile, around)', *keys])}) AS node",
        )
    )


def _zone_sql(decl: str, tile_size: str) -> str:
    return f"floor(({decl} + 90D) * (3600 / {tile_size}))"


def _tiles_per_zone_sql(zone: str, tile_size: str) -> str:
    return f"greatest(ceil({2 * HALF_TURN_ARCSEC} / {tile_size} * sin(({zone} + 0.5D) * radians({tile_size} / 3600))), 1)"


def sample_for_density(rows: DataFrame) -> DataFrame:
    """Sample rows to estimate tile density without shuffling the full table.

    The estimate only selects between two exact search strategies, so errors affect performance but not results.
    """
    return rows.sample(fraction=_sample_fraction(), seed=0)


def _sample_fraction() -> float:
    return min(1.0, _SAMPLED_ROWS_PER_CROWD / CROWDED_ROWS)


class LoadEstimate(NamedTuple):
    """Estimated counts of points, replicated probes and same-tile point pairs across all tiles."""

    n_points: float
    n_probes: float
    n_pairs: float


def _sampled_nodes(
    points: DataFrame, probe_sample: DataFrame | None, probe_node: str | None
) -> DataFrame:
    if probe_node:
        return probe_sample.selectExpr(
            "node", f"node = {probe_node} AS is_point", "true AS is_probe"
        )
    sample = sample_for_density(
        points.selectExpr("node", "true AS is_point", "false AS is_probe")
    )
    return (
        sample
        if probe_sample is None
        else sample.union(probe_sample.selectExpr("node", "false", "true"))
    )


def _estimate_load(rows: DataFrame) -> tuple[LoadEstimate, DataFrame | None]:
    """Return the load estimate and the skewed nodes (None if there are none).

    A node is skewed if it has roughly ``CROWDED_ROWS`` points or more, or if its probe-point pair count reaches the
    number of pairs among that many points. The latter check adds one point in case the sample missed it.
    """
    counts = rows.groupBy("node").agg(
        expr("count_if(is_point) points"), expr("count_if(is_probe) probes")
    )
    threshold = _sample_fraction() * CROWDED_ROWS
    is_skewed = f"points >= {threshold} OR (points + 1) * probes >= {threshold**2 / 2}"
    total_exprs = (
        f"double(nvl(sum({column}), 0)) / {_sample_fraction()}"
        for column in ("points", "probes")
    )
    pair_count_expr = (
        f"nvl(sum(points * (points - 1D) / 2), 0) / {_sample_fraction() ** 2}"
    )
    n_skewed, *load = counts.selectExpr(
        f"count_if({is_skewed})", *total_exprs, pair_count_expr
    ).first()
    return LoadEstimate(*load), (
        materialize(counts.filter(is_skewed).select("node")) if n_skewed else None
    )


class TileGrid:
    """A reusable spatial index over points keyed by ``node``.

    Most tiles are joined directly. Skewed (crowded) tiles, where that would run an all-pairs comparison in one task,
    are lazily split into :class:`~skyweave.operators.boxes.BoxLevels`. If ``probe_sample`` holds the probes for rows
    from :func:`sample_for_density`, tiles with many probe-point pairs are also treated as skewed. For a self-join,
    pass ``probe_node``, the SQL for the node containing each probe, so that one sample covers both sides.
    """

    def __init__(
        self,
        points: DataFrame,
        probe_sample: DataFrame | None = None,
        probe_node: str | None = None,
    ) -> None:
        self._points = self.ordinary_points = points
        self.load, self._crowded = _estimate_load(
            _sampled_nodes(points, probe_sample, probe_node)
        )
        self._boxes: BoxLevels | None = None
        if self.is_crowded:
            self.ordinary_points = points.join(self._crowded, "node", "left_anti")

    @property
    def is_crowded(self) -> bool:
        """Whether any tile is too dense for a direct join."""
        return self._crowded is not None

    @property
    def crowded_points(self) -> DataFrame:
        """The points in skewed tiles. Requires :attr:`is_crowded` to be true."""
        return self._in_crowds(self._points)

    def boxes(self) -> BoxLevels:
        """Return the box hierarchy for the skewed tiles, building it on first use."""
        self._boxes = self._boxes or BoxLevels(self.crowded_points)
        return self._boxes

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with every point within its search radius."""
        pairs = self._ordinary_pairs(probes)
        if self.is_crowded:
            pairs = pairs.unionByName(self.boxes().pairs(self._in_crowds(probes)))
        return pairs

    def witnesses(self, probes: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return at least one pair per probe for each distinct ``by`` value among the points within its radius."""
        pairs = self._ordinary_pairs(probes)
        if self.is_crowded:
            pairs = pairs.unionByName(
                self.boxes().witnesses(self._in_crowds(probes), by)
            )
        return pairs

    def nearest_candidates(self, probes: DataFrame, k: int) -> DataFrame:
        """Return candidate pairs that include each probe's ``k`` nearest points within its search radius."""
        pairs = self._ordinary_pairs(probes)
        if self.is_crowded:
            pairs = pairs.unionByName(self.boxes().nearest(self._in_crowds(probes), k))
        return pairs

    def ring_counts(
        self, probes: DataFrame, edges: Sequence[float], *pair_exprs: str
    ) -> DataFrame:
        """Return partial point counts ``n`` per probe and ``ring``, to be summed by the caller.

        ``pair_exprs`` are added as extra SQL columns. They are null for skewed tiles, where no pairs are generated.
        """
        pairs = assign_rings(probes.join(self.ordinary_points, "node"), edges)
        counts = pairs.selectExpr(*quoted_columns(probes), "ring", "n", *pair_exprs)
        if self.is_crowded:
            counts = union_all(
                [counts, self.boxes().ring_counts(self._in_crowds(probes), edges)]
            )
        return counts

    def _ordinary_pairs(self, probes: DataFrame) -> DataFrame:
        return probes.join(self.ordinary_points, "node").filter(
            f"{SQUARED_CHORD} <= reach"
        )

    def _in_crowds(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self._crowded, ["node"], "left_semi")
