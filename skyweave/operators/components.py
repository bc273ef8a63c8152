"""Connected components of a graph whose edges can be range-partitioned by locality."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.healpix import with_cell
from skyweave.operators.joins import lookup_join
from skyweave.sources.scratch import materialize

LINKS_PER_TASK = 250_000
_ORDERING_NSIDE = 2**18


def connected_components(edges: DataFrame) -> DataFrame:
    """Run :func:`components_by_place` on edges with ``ra`` and ``decl``, ordered along a space-filling curve."""
    return components_by_place(with_cell(edges, _ORDERING_NSIDE, "place"))


def components_by_place(edges: DataFrame) -> DataFrame:
    """Label each vertex (``member``) of the edges (``u``, ``v``) with the lowest id in its ``component``.

    Edges also have a bigint locality key, ``place``, which is similar for related edges and is used to
    range-partition them into about ``LINKS_PER_TASK`` edges per task. Each task finds the components of its
    partition. Vertices that appear in several partitions connect those local components, and that much
    smaller graph is merged in the same way. The number of passes is logarithmic in the graph size,
    regardless of path length, and no component has to fit in a task.
    """
    id_type = dict(edges.dtypes)["u"]
    # Edges compress to a few bytes each, so write small files to bound the number of edges per read task.
    edges = materialize(
        edges.select("u", "v", "place"), maxRecordsPerFile=str(LINKS_PER_TASK)
    )
    roots_by_pass = []
    while True:
        n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
        partitioned = (
            edges.repartitionByRange(n_partitions, "place", "u", "v")
            if n_partitions > 1
            else edges.coalesce(1)
        )
        local_roots = materialize(
            partitioned.mapInArrow(
                _make_slice_merger(), f"member {id_type}, root {id_type}, place bigint"
            )
        )
        if n_partitions == 1:
            break
        min_roots = materialize(
            local_roots.groupBy("member").agg(expr("min(root) AS via"))
        )
        roots_by_pass.append(min_roots)
        cross_partition_edges = local_roots.join(min_roots, "member").filter(
            "root <> via"
        )
        edges = materialize(
            cross_partition_edges.groupBy("root", "via")
            .min("place")
            .toDF("u", "v", "place")
        )

    labels = local_roots.selectExpr("member", "root AS component")
    for min_roots in reversed(roots_by_pass):
        labels = lookup_join(
            min_roots, labels.toDF("via", "component"), ["via"], "left"
        )
        labels = labels.selectExpr("member", "coalesce(component, via) AS component")
    return labels


def _make_slice_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package installed."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in "uv" for batch in batches]
        )
        locality_keys = pa.concat_arrays([batch["place"] for batch in batches])
        vertex_idx = (
            pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int64) - 1
        )
        edges = vertex_idx.reshape(2, -1)
        root = np.arange(vertex_idx.max() + 1)
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            edges = root[edges]
        endpoint_idx = np.empty_like(root)
        endpoint_idx[vertex_idx] = np.arange(len(vertex_idx))
        yield pa.record_batch(
            {
                "member": endpoints.take(endpoint_idx),
                "root": endpoints.take(endpoint_idx[root]),
                "place": locality_keys.take(endpoint_idx % len(locality_keys)),
            }
        )

    return find_local_components
