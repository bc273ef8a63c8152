"""Spatial searches over groups of points that are too large for brute-force comparison.

The points of a hot group are sorted along a space-filling curve and split into small chunks. Each chunk
gets a leaf bounding box, and neighbouring boxes are grouped into parent boxes; each level is a table. Probes
are joined to the levels top-down, pruning every box that cannot affect the result, so they are compared with
the points of only a few leaves. No join key holds more than one leaf, and the results are exact.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from skyweave.functions.healpix import MAX_NSIDE, with_cell
from skyweave.functions.numeric import with_pushdown_barrier
from skyweave.functions.sky import squared_chord_to_arcsec_sql
from skyweave.operators.joins import (
    broadcast_if_small,
    lookup_join,
    quoted_columns,
    spread_join,
    task_count,
    union_all,
)
from skyweave.operators.ranking import with_rank
from skyweave.operators.vectors import AXES, SQUARED_CHORD, ring_sql, squared_length_sql
from skyweave.sources.scratch import materialize

POINTS_PER_BOX = 128
BOXES_PER_PARENT = 32
# A nearest-neighbour search sorts its candidate boxes and points, so these two limits bound task memory.
SEARCHES_PER_TASK = 5_000
CANDIDATES_PER_TASK = 3_000_000

# Squared distance from a probe to the closest part of a box, to its farthest corner, and to its representative point.
_NEAR = squared_length_sql("greatest(low{0} - a{0}, a{0} - high{0}, 0)")
_FAR = squared_length_sql("greatest(a{0} - low{0}, high{0} - a{0})")
_KNOWN = squared_length_sql("a{0} - some{0}")
_SPOT = ["node", "ax", "ay", "az"]
_BOXES_PER_BLOCK = 8
_BOXES_PER_COUNT = 128
_BOUNDS = {"low": "min", "high": "max", "some": "first"}


class BoxLevels:
    """A bounding-box hierarchy over the points of each ``node``. Probes need ``node`` and ``reach`` columns."""

    def __init__(self, points: DataFrame) -> None:
        indexed = with_cell(points, MAX_NSIDE, "curve", "b_ra", "b_decl")
        ranked = with_rank(indexed, ["node"], ["curve", "bx", "by", "bz", "b_row_id"])
        self._points = ranked.selectExpr(
            *quoted_columns(points), f"rank div {POINTS_PER_BOX} AS box"
        )
        self._levels: list[DataFrame] = []
        boxes = materialize(_build_leaf_boxes(self._points))
        max_box_id = boxes.selectExpr("nvl(max(box), 0)").first()[0]
        while max_box_id >= 2 * BOXES_PER_PARENT:
            self._levels.insert(
                0, boxes.selectExpr("*", f"box div {BOXES_PER_PARENT} AS parent")
            )
            boxes = materialize(_build_parent_boxes(self._levels[0]))
            max_box_id //= BOXES_PER_PARENT
        # All probes of a node start at its few top-level boxes, so broadcast those to avoid a skewed join.
        self._levels.insert(0, broadcast_if_small(boxes))

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with every point within its ``reach``."""
        columns = [*quoted_columns(probes), "box"]
        for boxes in self._levels:
            probes = _join_child_boxes(probes, boxes).select(*columns)
        return self._with_points(probes).filter(f"{SQUARED_CHORD} <= reach")

    def witnesses(self, probes: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return a subset of :meth:`pairs` covering every value of the point columns ``by`` in each probe's reach.

        A box entirely within reach contributes one point per value. Only boxes on the boundary are expanded.
        """
        columns = [*quoted_columns(probes), "box"]
        pair_dfs = []
        is_contained = expr(f"sqrt({_FAR}) + 1e-13 < sqrt(reach)")
        for depth, boxes in enumerate(self._levels, 1):
            ancestor_box = expr(
                f"box div {BOXES_PER_PARENT ** (len(self._levels) - depth)}"
            )
            representatives = self._points.withColumn(
                "box", ancestor_box
            ).dropDuplicates(["node", "box", *by])
            candidates = _join_child_boxes(probes, boxes)
            pair_dfs.append(
                lookup_join(
                    candidates.filter(is_contained).select(*columns),
                    representatives,
                    ["node", "box"],
                ).drop("box")
            )
            probes = candidates.filter(~is_contained).select(*columns)
        return union_all(
            [*pair_dfs, self._with_points(probes).filter(f"{SQUARED_CHORD} <= reach")]
        )

    def nearest(self, probes: DataFrame, k: int) -> DataFrame:
        """Pair each probe with the ``k`` nearest points of its node that are within its ``reach``.

        Each box has a representative point. The distance to the k-th closest one bounds the rest of the search.
        """
        partition_sql = f"PARTITION BY search, {', '.join(_SPOT)}"
        frame_sql = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        bound_sql = f"nth_value(known, {k}) OVER ({partition_sql} ORDER BY known {frame_sql}) * (1 + 1e-12)"
        searches = materialize(_deduplicate_probes(probes))
        # Searches are small but compute-heavy, so size the partitions by row count rather than by bytes.
        n_tasks = task_count(probes.sparkSession, searches.count(), SEARCHES_PER_TASK)
        searches = searches.repartition(n_tasks, "search")
        for depth, boxes in enumerate(self._levels):
            boxes = broadcast_if_small(boxes) if depth else boxes
            searches = (
                _join_child_boxes(searches, boxes.filter(f"copy_no <= {k}"))
                .selectExpr(
                    "search",
                    *_SPOT,
                    "reach",
                    "box",
                    f"{_NEAR} AS near",
                    f"{_KNOWN} AS known",
                )
                .repartition(n_tasks, "search")
                .selectExpr(
                    "search",
                    *_SPOT,
                    f"least(reach, {bound_sql}) AS reach",
                    "box",
                    "near",
                )
                .filter("near <= reach")
                .drop("near")
            )
        nearest_points = (
            spread_join(
                materialize(searches),
                self._points,
                ["box", "node"],
                CANDIDATES_PER_TASK // POINTS_PER_BOX,
            )
            .filter(f"{SQUARED_CHORD} <= reach")
            .selectExpr(
                "*",
                f"row_number() OVER ({partition_sql} ORDER BY {squared_chord_to_arcsec_sql(SQUARED_CHORD)}, b_row_id) AS place",
            )
            .filter(f"place <= {k}")
        )
        return lookup_join(
            probes, nearest_points.drop("search", "box", "reach", "place"), _SPOT
        )

    def ring_counts(self, probes: DataFrame, edges: Sequence[float]) -> DataFrame:
        """Count the points of each probe's node in every non-empty ``ring`` around the probe, as ``n``.

        Neighbouring probes traverse the hierarchy as a block, represented by its bounding sphere. A box that falls in
        one ring for the whole block is counted without reading its points. Boxes that may cross a ring edge are counted
        in NumPy, block by box, so no row is generated per pair or even per probe and box.
        """
        blocks = materialize(_build_probe_blocks(probes))
        sphere_cols = [*_SPOT, "reach", "block", "spread"]
        in_single_ring = f"ring = {ring_sql('far', edges)}"
        unresolved = blocks.select(*sphere_cols)
        count_dfs = []
        for boxes in self._levels:
            candidates = (
                _join_child_boxes(unresolved, boxes)
                .withColumn(
                    "near",
                    with_pushdown_barrier(
                        expr(f"pow(greatest(sqrt({_NEAR}) - spread, 0), 2)")
                    ),
                )
                .withColumn(
                    "far", with_pushdown_barrier(expr(f"pow(sqrt({_FAR}) + spread, 2)"))
                )
                .withColumn("ring", expr(ring_sql("near", edges)))
            )
            count_dfs.append(
                candidates.filter(f"{in_single_ring} AND ring < {len(edges)}").select(
                    "node", "block", "ring", "n"
                )
            )
            unresolved = candidates.filter(f"NOT {in_single_ring}").select(
                *sphere_cols, "box"
            )

        block_positions = blocks.select("node", "block", "spots")
        block_counts = (
            union_all(count_dfs)
            .groupBy("node", "block", "ring")
            .agg(expr("sum(n) AS n"))
        )
        block_counts = block_counts.join(block_positions, ["node", "block"]).selectExpr(
            "node", "inline(spots)", "ring", "n"
        )
        box_points = (
            self._points.groupBy("node", "box", "bx", "by", "bz")
            .count()
            .groupBy("node", "box")
        )
        box_points = box_points.agg(
            expr("collect_list(struct(bx, by, bz, double(count))) AS points")
        )
        work_items = (
            unresolved.selectExpr(
                "node", "block", "box", f"box div {_BOXES_PER_COUNT} AS part"
            )
            .join(box_points, ["node", "box"])
            .repartition(
                4 * probes.sparkSession.sparkContext.defaultParallelism,
                "node",
                "block",
                "part",
            )
            .groupBy("node", "block", "part")
            .agg(expr("collect_list(points) AS boxes"))
        )
        work_keys = unresolved.selectExpr(
            "node", "block", f"box div {_BOXES_PER_COUNT} AS part"
        ).distinct()
        work_items = work_items.join(
            work_keys.join(block_positions, ["node", "block"]).hint("merge"),
            ["node", "block", "part"],
        )
        counts = block_counts.union(
            work_items.select("node", "spots", "boxes").mapInArrow(
                _make_ring_counter(edges), block_counts.schema
            )
        )
        return lookup_join(
            probes, counts.groupBy(*_SPOT, "ring").agg(expr("sum(n) AS n")), _SPOT
        )

    def _with_points(self, probes: DataFrame) -> DataFrame:
        return probes.join(self._points, ["node", "box"]).drop("box")


def _build_leaf_boxes(points: DataFrame) -> DataFrame:
    """Build the leaf bounding boxes, numbering those that hold only duplicates of one position in ``copy_no``.

    Duplicates are ordered by ``row_id``, so a k-nearest-neighbour search can skip all but the first k boxes.
    """
    bounds = (
        expr(f"{agg_func}(b{axis}) AS {prefix}{axis}")
        for prefix, agg_func in _BOUNDS.items()
        for axis in AXES
    )
    is_single_position = " AND ".join(f"low{axis} = high{axis}" for axis in AXES)
    row_number_sql = f"row_number() OVER (PARTITION BY node, lowx, lowy, lowz, {is_single_position} ORDER BY box)"
    boxes = points.groupBy("node", "box").agg(expr("count(*) AS n"), *bounds)
    return boxes.selectExpr(
        "*", f"if({is_single_position}, {row_number_sql}, 1) AS copy_no"
    )


def _build_parent_boxes(boxes: DataFrame) -> DataFrame:
    bounds = (
        expr(f"{agg_func}({prefix}{axis}) AS {prefix}{axis}")
        for prefix, agg_func in _BOUNDS.items()
        for axis in AXES
    )
    parents = boxes.groupBy("node", expr("parent AS box"))
    return parents.agg(expr("sum(n) AS n"), *bounds, expr("min(copy_no) AS copy_no"))


def _build_probe_blocks(probes: DataFrame) -> DataFrame:
    """Group distinct probe positions into blocks along the space-filling curve.

    Each block lists its positions in ``spots``, all within ``spread`` of the block's centre.
    """
    indexed = with_cell(probes, MAX_NSIDE, "curve", "a_ra", "a_decl")
    positions = materialize(
        indexed.groupBy(*_SPOT).agg(
            expr("max(reach) AS reach"), expr("min(curve) AS curve")
        )
    )
    blocks = with_rank(positions, ["node"], ["curve", *_SPOT[1:]]).groupBy(
        "node", expr(f"rank div {POINTS_PER_BOX * _BOXES_PER_BLOCK} AS block")
    )
    radius_sql = f"(sqrt({squared_length_sql('max(a{0}) - min(a{0})')}) / 2 + 1e-14)"
    return blocks.agg(
        expr("collect_list(struct(ax, ay, az)) AS spots"),
        expr(f"{radius_sql} AS spread"),
        expr(f"pow(sqrt(max(reach)) + {radius_sql}, 2) AS reach"),
        *(expr(f"(min(a{axis}) + max(a{axis})) / 2 AS a{axis}") for axis in AXES),
    )


def _make_ring_counter(
    edges: Sequence[float],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package installed."""
    edges, output_cols = np.array(edges), [*_SPOT, "ring", "n"]

    def count_below_edges(
        positions: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        below = points.min(axis=1)[:, None] - positions
        above = positions - points.max(axis=1)[:, None]
        min_sq_dist = (np.maximum(below, above).clip(0) ** 2).sum(axis=0)
        max_sq_dist = (np.minimum(below, above) ** 2).sum(axis=0)
        counts = (max_sq_dist < edges[:, None]) * weights.sum()
        crosses_edge = (min_sq_dist < edges[:, None]) & (edges[:, None] <= max_sq_dist)
        unresolved_idx = np.flatnonzero(crosses_edge.any(axis=0))
        sq_dists = np.zeros((len(unresolved_idx), len(weights)))
        for probe_coords, point_coords in zip(positions[:, unresolved_idx], points):
            deltas = np.subtract.outer(probe_coords, point_coords)
            sq_dists += np.square(deltas, out=deltas)
        for edge_idx in np.flatnonzero(crosses_edge.any(axis=1)):
            counts[edge_idx, unresolved_idx] = np.einsum(
                "ij,j->i", sq_dists < edges[edge_idx], weights
            )
        return counts

    def count_by_ring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, positions, boxes in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            positions, box_points = np.array(positions.values.flatten()), (
                np.array(box.values.flatten()) for box in boxes
            )
            ring_counts = np.diff(
                sum(
                    count_below_edges(positions, box[:3], box[3]) for box in box_points
                ),
                axis=0,
                prepend=0,
            )
            ring_idx, probe_idx = ring_counts.nonzero()
            result_arrays = ring_idx.astype(np.int32), ring_counts[
                ring_idx, probe_idx
            ].astype(np.int64)
            yield pa.record_batch(
                [
                    pa.repeat(node, len(probe_idx)),
                    *positions[:, probe_idx],
                    *result_arrays,
                ],
                names=output_cols,
            )

    return count_by_ring


def _deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Deduplicate probes by node and position, since duplicates get the same result.

    Adds a hash, ``search``, as the partition key. A window normalizes floating-point keys, so it would not
    recognize a partitioning by the position itself, and would reshuffle the rows into partitions sized by bytes.
    """
    positions = probes.groupBy(*_SPOT).agg(expr("max(reach) AS reach"))
    return positions.withColumn("search", xxhash64(*_SPOT))


def _join_child_boxes(probes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each probe to the direct children of its current box or node that are within its ``reach``."""
    join_keys = ["node", "parent"] if "parent" in boxes.columns else ["node"]
    return lookup_join(
        probes.withColumnRenamed("box", "parent"), boxes, join_keys
    ).filter(f"{_NEAR} <= reach")
