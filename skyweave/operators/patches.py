"""Tile join for two large tables, using a single shuffle of narrow rows.

A *patch* is a square block of tiles. Each probe is partitioned by the patch that contains it, and each point is
replicated to every patch within the radius, usually just one. Unit vectors, tile ids and probe replicas for
neighbouring tiles are computed after the shuffle. All pairs for a probe end up in the same partition, so ranking
them needs no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.operators.grid import TileGrid, with_tile_node, node_sql, explode_to_tiles
from skyweave.operators.joins import lookup_join, task_count
from skyweave.operators.vectors import as_probes, with_unit_vectors
from skyweave.sources.scratch import materialize

# Below this row count a side can be broadcast, which avoids shuffling the other side.
LARGE_SIDE_ROWS = 200_000
ROWS_PER_TASK = 1_000_000
PATCH = ("patch", "task")

_TILES_PER_SIDE = 8


class Patches:
    """A patch-partitioned join of probes to the points of ``grid``.

    ``side_sql`` is the grid's tile side length, and ``same`` lists additional equi-join columns.
    """

    def __init__(
        self, grid: TileGrid, radius_sql: str, side_sql: str, same: Sequence[str]
    ) -> None:
        self._grid = grid
        self._radius = radius_sql
        self._side = side_sql
        self._patch_side = f"({_TILES_PER_SIDE} * {side_sql})"
        self._probe_keys, self._point_keys = (
            [f"string({prefix}_{name})" for name in same] for prefix in "ab"
        )

    @property
    def pay_off(self) -> bool:
        """Whether the points and the expected probes are both too large to broadcast."""
        return (
            min(self._grid.load.n_points, self._grid.load.n_probes) >= LARGE_SIDE_ROWS
        )

    def meet(self, left: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Join each left row, as a probe, to the points in every tile that its search radius overlaps.

        Returns the candidate pairs, partitioned by ``PATCH``, and the left rows excluded from the join. A dense
        region would overload a single task, so left rows in patches within range of one are excluded and must be
        searched on the grid instead. The second result is ``None`` if there are no dense regions.
        """
        probes = as_probes(left)
        points = self._in_patches(self._grid.ordinary_points)
        probe_patch = expr(
            node_sql("a_ra", "a_decl", self._patch_side, *self._probe_keys)
        )
        probes = probes.withColumn("patch", probe_patch)
        dense_patch_rows = None
        if self._grid.is_crowded:
            dense_patches = materialize(
                self._in_patches(self._grid.crowded_points).select("patch").distinct()
            )
            dense_patch_rows = lookup_join(
                probes, dense_patches, ["patch"], "left_semi"
            )
            dense_patch_rows = dense_patch_rows.selectExpr(
                *(f"`a_{name}` AS `{name}`" for name in left.columns)
            )
            probes = lookup_join(probes, dense_patches, ["patch"], "left_anti")
        probes = self._sent(probes, "a").withColumn("patch", probe_patch)
        probes = explode_to_tiles(probes, self._radius, self._side, *self._probe_keys)
        points = with_tile_node(self._sent(points, "b"), self._side, *self._point_keys)
        return probes.join(points.hint("merge"), ["node", *PATCH]), dense_patch_rows

    def _in_patches(self, points: DataFrame) -> DataFrame:
        centres = points.drop("node").selectExpr(
            "*", "b_ra AS a_ra", "b_decl AS a_decl"
        )
        replicated = explode_to_tiles(
            centres, self._radius, self._patch_side, *self._point_keys
        )
        return replicated.drop("a_ra", "a_decl", "reach").withColumnRenamed(
            "node", "patch"
        )

    def _sent(self, rows: DataFrame, prefix: str) -> DataFrame:
        n_tasks = task_count(
            rows.sparkSession,
            self._grid.load.n_points + self._grid.load.n_probes,
            ROWS_PER_TASK,
        )
        repartitioned = rows.selectExpr(
            "*", f"int(pmod(patch, {n_tasks})) AS task"
        ).repartitionById(n_tasks, "task")
        return with_unit_vectors(repartitioned, prefix)
