"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard.

Rows are clustered into regions by direction, and each region is hash-partitioned into shards, so dense clusters do
not skew shard sizes. Queries probe the shards of their nearest regions in blocks; each task processes one shard and
one block. The number of regions to probe is tuned on a sample: a few for clustered data, up to all of them otherwise.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from skyweave.llm.arrays import (
    from_list_column,
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
)
from skyweave.llm.hnsw import Graph, GraphSettings
from skyweave.llm.regions import Regions
from skyweave.llm.tasks import OutputSchema, column_type
from skyweave.sources.scratch import materialize

SHARD_VECTORS = 8192
MAX_REGIONS = 1024
SAMPLE_VECTORS = 32 * MAX_REGIONS
BLOCK_QUERIES = 2048
TRIAL_QUERIES = 32
ROUTING_TRIAL_QUERIES = 256


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as a regular table with one row per shard.

    Each row holds the shard's ``region`` and its centroid (``centre``), the distinct ``vectors``, the ``ids`` for each
    vector (``n_ids`` of them, ascending), and the graph as ``layer_sizes`` and a flat array of ``neighbours``.

    Both indexed rows and queries are dropped if the id is null or the vector is null, empty, all zeros or has a null
    or non-finite component. Identical rows are deduplicated. Shorter vectors are zero-padded.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        shard_vectors: int = SHARD_VECTORS,
        settings: GraphSettings = GraphSettings(),
        sample_vectors: int = SAMPLE_VECTORS,
    ) -> "VectorIndex":
        """Index every valid row (``vec_id``, ``embedding``) in shards of about ``shard_vectors`` vectors.

        At most ``MAX_REGIONS`` centroids are fitted on a hash-based sample of up to ``sample_vectors`` rows. Each shard
        adds a search for every query that probes its region, so a region is split only once it can fill two shards.
        """
        output = OutputSchema(
            rows.sparkSession,
            """shard bigint, region int, centre array<double>, ids array<bigint>, n_ids array<int>,
            vectors array<double>, degree int, layer_sizes array<int>, neighbours array<int>""",
        )
        valid_df = _prepare_vectors(rows)
        n_regions = min(math.ceil(valid_df.count() / shard_vectors), MAX_REGIONS)
        regions = Regions(np.ones((1, 1)))
        if n_regions > 1:
            regions = Regions.fit(
                _to_matrix(_sample(valid_df, sample_vectors).toArrow()["embedding"]),
                n_regions,
            )
        assigned_df = _assign_nearest_regions(valid_df, regions, 1)
        sizes = _count_rows_per_region(assigned_df, len(regions.centres))
        n_shards = np.maximum(sizes // shard_vectors, sizes > 0)
        # Empty regions are not stored, so renumber the rest to keep region ids contiguous.
        region_ids = np.cumsum(sizes > 0) - 1
        centroids = rows.sparkSession.sparkContext.broadcast(regions.centres)

        def build_shard(table: pa.Table) -> pa.Table:
            shard = table["shard"][0].as_py()
            region = table["region"][0].as_py()
            ids = table["vec_id"].to_numpy()
            vectors, nodes = np.unique(
                _to_matrix(table["embedding"]), axis=0, return_inverse=True
            )
            permutation = np.random.default_rng(shard).permutation(len(vectors))
            vectors = vectors[permutation]
            nodes = np.argsort(permutation)[nodes.ravel()]
            graph = Graph.build(vectors, settings, seed=shard)
            row = {
                "shard": shard,
                "region": int(region_ids[region]),
                "centre": centroids.value[region],
                "ids": ids[np.lexsort((ids, nodes))],
                "n_ids": np.bincount(nodes).tolist(),
                "vectors": vectors.ravel(),
                "degree": graph.degree,
                "layer_sizes": graph.layer_sizes.tolist(),
                "neighbours": graph.neighbours,
            }
            return output.table({name: [value] for name, value in row.items()})

        sharded_df = assigned_df.withColumn(
            "shard",
            _lookup_by_region(lengths_to_offsets(n_shards))
            + pmod("lot", _lookup_by_region(n_shards)),
        )
        by_shard = sharded_df.repartitionByRange(
            max(1, int(n_shards.sum())), "shard"
        ).groupBy("shard")
        return cls(materialize(by_shard.applyInArrow(build_shard, output.schema)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 128,
        exclude_self: bool = True,
        min_recall: float = 0.9,
    ) -> DataFrame:
        """Return the approximate top ``k`` for each query (``vec_id``, ``embedding``). A wider ``beam`` raises recall.

        Reaching ``min_recall`` depends on the data, so the search is first tuned against brute force on hash-sampled
        queries. ``ROUTING_TRIAL_QUERIES`` determine how many regions to probe, using up to half of the allowed recall
        loss. In each shard, ``TRIAL_QUERIES`` per block then widen the beam until the loss fits the remaining budget.

        Columns: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product of the original vectors
        in double precision. Ties are broken by ascending id. Distinct queries that share an id are ranked separately.
        """
        queries = _prepare_vectors(queries)
        n_probes, routing_recall = self._sufficient_visits(
            queries, k, exclude_self, (1 + min_recall) / 2
        )

        def search_graph(
            shard: dict, vectors: np.ndarray, block: np.ndarray
        ) -> np.ndarray:
            graph = Graph(
                vectors, shard["degree"], shard["layer_sizes"], shard["neighbours"]
            )
            min_beam = max(beam, 2 * k)
            tuned_beam = graph.sufficient_beam(
                block[:TRIAL_QUERIES], k + 1, min_beam, min_recall / routing_recall
            )
            return graph.search(block, tuned_beam, keep=min_beam)

        return self._merged(queries, n_probes, k, exclude_self, search_graph).drop(
            "lot", "region"
        )

    def search_exactly(
        self, queries: DataFrame, k: int, exclude_self: bool = True
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search`, comparing every query block with every shard."""
        return self._scanned(_prepare_vectors(queries), k, exclude_self).drop(
            "lot", "region"
        )

    def recall(self, queries: DataFrame, k: int, beam: int = 128) -> float:
        """Return the recall@k of :meth:`search`, or 1 if there are no true neighbours."""
        retrieved_df = (
            self.search(queries, k, beam)
            .select("query_id", "vec_id", lit(1).alias("found"))
            .distinct()
        )
        joined_df = self.search_exactly(queries, k).join(
            retrieved_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(expr("coalesce(avg(coalesce(found, 0)), 1)")).first()[0]

    @cached_property
    def _directory(self) -> list[Row]:
        """Region metadata, sorted by region: ``centre``, ``first`` and ``last`` shard, and ``n_rows``."""
        agg_exprs = (
            "first(centre) AS centre",
            "min(shard) AS first",
            "max(shard) AS last",
            "sum(size(ids)) AS n_rows",
        )
        return sorted(
            self.shards.groupBy("region").agg(*map(expr, agg_exprs)).collect()
        )

    @cached_property
    def _regions(self) -> Regions:
        return Regions(np.array([region.centre for region in self._directory]))

    def _sufficient_visits(
        self, queries: DataFrame, k: int, exclude_self: bool, target_recall: float
    ) -> tuple[int, float]:
        """Apply :meth:`Regions.sufficient_visits`, with a minimum so the probed regions always exceed ``k`` rows."""
        sizes = sorted(region.n_rows for region in self._directory)
        if (min_probes := int(np.searchsorted(np.cumsum(sizes), k + 1)) + 1) >= len(
            sizes
        ):
            return len(sizes), 1.0
        sample_df = materialize(_sample(queries, ROUTING_TRIAL_QUERIES))
        if not len(sample_table := sample_df.toArrow().sort_by("lot")):
            return len(sizes), 1.0
        ground_truth = (
            self._scanned(sample_df, k, exclude_self)
            .groupBy("lot", "region")
            .count()
            .toArrow()
        )
        query_hashes, query_indices = np.unique(
            ground_truth["lot"].to_numpy(), return_inverse=True
        )
        neighbour_counts = np.zeros((len(query_hashes), len(sizes)), np.int64)
        neighbour_counts[query_indices, ground_truth["region"].to_numpy()] = (
            ground_truth["count"].to_numpy()
        )
        vectors = _to_matrix(sample_table["embedding"], self._regions.width)[
            sample_table["lot"].to_numpy().searchsorted(query_hashes)
        ]
        n_probes, routing_recall = self._regions.sufficient_visits(
            vectors, neighbour_counts, target_recall
        )
        return max(n_probes, min_probes), routing_recall

    def _scanned(self, queries: DataFrame, k: int, exclude_self: bool) -> DataFrame:
        def scan_shard(
            shard: dict, vectors: np.ndarray, block: np.ndarray
        ) -> np.ndarray:
            min_ids = shard["ids"][lengths_to_offsets(shard["n_ids"])[:-1]]
            return np.array(
                [np.lexsort((min_ids, -(vectors @ query)))[: 4 * k] for query in block]
            )

        return self._merged(queries, len(self._directory), k, exclude_self, scan_shard)

    def _merged(
        self,
        queries: DataFrame,
        n_probes: int,
        k: int,
        exclude_self: bool,
        find_candidates: Callable[[dict, np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return the top ``k`` from each query's ``n_probes`` nearest regions, including ``lot`` and ``region``."""
        output = OutputSchema(
            queries.sparkSession,
            "query_id bigint, lot bigint, region int, vec_id bigint, score double",
        )

        def search_shard(shard_table: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard_table) or not len(block):
                return output.table()
            block = block.sort_by("lot")
            shard = {
                name: shard_table[name].to_numpy()[0]
                for name in shard_table.column_names
            }
            vectors = shard["vectors"].reshape(len(shard["n_ids"]), -1)
            id_offsets = lengths_to_offsets(shard["n_ids"])
            query_vectors = _to_matrix(block["embedding"], vectors.shape[1])
            top_k = []
            for query_id, query, nodes in zip(
                block["vec_id"].to_numpy(),
                query_vectors,
                find_candidates(shard, vectors, query_vectors),
            ):
                nodes = nodes[nodes >= 0]
                counts = np.minimum(shard["n_ids"][nodes], k + 1)
                ids = shard["ids"][concat_ranges(id_offsets[nodes], counts)]
                # Sum left to right so that equal vectors get identical floating-point scores in every shard.
                scores = np.repeat(
                    (vectors[nodes] * query).cumsum(axis=1)[:, -1], counts
                )
                order = np.lexsort((ids, -scores))
                order = (order[ids[order] != query_id] if exclude_self else order)[:k]
                top_k.append((ids[order], scores[order]))
            query_keys = block.select(["vec_id", "lot", "region"]).rename_columns(
                {"vec_id": "query_id"}
            )
            query_keys = query_keys.take(
                np.repeat(range(len(top_k)), [len(ids) for ids, _ in top_k])
            )
            ids, scores = map(np.concatenate, zip(*top_k))
            return output.table(
                dict(
                    zip(query_keys.column_names, query_keys.columns),
                    vec_id=ids,
                    score=scores,
                )
            )

        probes = _assign_nearest_regions(queries, self._regions, n_probes)
        n_blocks = _lookup_by_region(
            -(-_count_rows_per_region(probes, len(self._directory)) // BLOCK_QUERIES)
        )
        first_shard, last_shard = (
            _lookup_by_region(region[bound] for region in self._directory)
            for bound in ("first", "last")
        )
        blocks = probes.withColumn("block", pmod("lot", n_blocks))
        blocks = blocks.withColumn("shard", explode(sequence(first_shard, last_shard)))
        shards = self.shards.drop("centre").filter(n_blocks > 0)
        shards = shards.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "lot").orderBy(desc("score"), "vec_id")
        )
        ranked_df = (
            cogrouped.applyInArrow(search_shard, output.schema)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score", "lot", "region")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate, add a row hash as ``lot``, and materialize the result."""
    valid_df = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    return materialize(
        valid_df.distinct().withColumn("lot", xxhash64("vec_id", "embedding"))
    )


def _sample(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows. Large tables are pre-filtered before task results are merged."""
    stride = max(1, df.count() // (2 * max(size, SAMPLE_VECTORS)))
    return df.filter(xxhash64("lot") % stride == 0).orderBy("lot").limit(size)


def _assign_nearest_regions(df: DataFrame, regions: Regions, count: int) -> DataFrame:
    """Explode each row over its ``count`` nearest regions, adding a ``region`` column."""
    if count == len(regions.centres):
        return df.withColumn(
            "region", explode(lit(list(range(count))).cast("array<int>"))
        )
    spark = df.sparkSession
    vector_type = column_type(df, "embedding")
    output = OutputSchema(
        spark, f"vec_id bigint, embedding {vector_type}, lot bigint, region array<int>"
    )
    broadcast_regions = spark.sparkContext.broadcast(regions)

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nearest = broadcast_regions.value.nearest(
                _to_matrix(batch["embedding"], broadcast_regions.value.width), count
            )
            region_lists = to_list_column(
                nearest.ravel(), count * np.arange(len(batch) + 1)
            )
            yield output.batch(
                dict(zip(batch.column_names, batch.columns), region=region_lists)
            )

    # Rounding can decide between two centroids, so materialize the assignment to keep it stable across task retries.
    return materialize(df.mapInArrow(assign_regions, output.schema)).withColumn(
        "region", explode("region")
    )


def _count_rows_per_region(assigned_df: DataFrame, n_regions: int) -> np.ndarray:
    counts = dict(assigned_df.groupBy("region").count().collect())
    return np.array([counts.get(region, 0) for region in range(n_regions)], np.int64)


def _lookup_by_region(numbers: Iterable[int]) -> Column:
    """Return a column that indexes ``numbers`` by each row's ``region``."""
    return get(lit(list(map(int, numbers))).cast("array<bigint>"), "region")


def _to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a list column to a zero-padded matrix of doubles, truncated to ``width`` if given."""
    values, offsets = from_list_column(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
