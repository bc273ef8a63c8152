"""Test sharded HNSW vector search against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyweave.llm import vector_search
from skyweave.llm.hnsw import Graph, GraphSettings
from skyweave.llm.queries import nearest_vectors
from skyweave.llm.regions import Regions
from skyweave.llm.vector_search import VectorIndex
from tests.llm.corpus import read_table_rows
from tests.plans import get_plan_metrics


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.table(list(map(list, zip(*rows))) or [[], []], schema=schema)
    conflicting_columns = (
        f"0 AS {name}" for name in ("shard", "region", "block", "lot", "score")
    )
    return spark.createDataFrame(table).selectExpr("*", *conflicting_columns)


def check_and_compute_recall(results, vectors, query_ids, k):
    """Validate ranks, ordering and scores, and return recall@k."""
    by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-scores.round(12), kind="stable")[:k])
        )
    return hits / (k * len(by_query))


@pytest.mark.parametrize("shape", ["sphere", "varied lengths", "tight clusters"])
def test_single_graph_finds_nearest_neighbours(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2500, 32))
    if shape == "tight clusters":
        vectors = 0.02 * vectors + vectors[rng.zipf(1.5, 2500) % 40]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "varied lengths":
        vectors *= rng.lognormal(0, 0.5, (2500, 1))
    graph = Graph.build(vectors)
    queries = vectors[:150]
    assert len(graph.layer_sizes) > 1 and graph.neighbours.ndim == 1
    actual = graph.search(queries, 128)[:, :10]
    expected = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        >= 9.5
    )


def test_merges_results_across_shards_and_blocks_with_many_duplicates(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 25)
    vectors = (
        np.random.default_rng(1)
        .normal(size=(1500, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    VectorIndex.build(df, shard_vectors=500).shards.write.parquet(
        str(tmp_path / "index")
    )
    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")))
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.shards.count() == 3
    recall = check_and_compute_recall(
        index.search(queries_df, 10).collect(), vectors, range(0, 1500, 20), 10
    )
    assert recall >= 0.95 and index.recall(queries_df, 10) == pytest.approx(recall)


@pytest.mark.parametrize("dimensions", [64, 384])
def test_beam_widens_until_min_recall_is_met(spark, dimensions):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(3000, dimensions))
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(df, 1500, GraphSettings(degree=4, build_beam=16))
    queries_df = df.filter("vec_id % 20 = 0")
    query_ids = range(0, 3000, 20)
    fixed, widened = (
        index.search(queries_df, 10, beam=20, min_recall=min_recall).collect()
        for min_recall in (0, 0.9)
    )
    assert (
        check_and_compute_recall(fixed, vectors, query_ids, 10)
        < 0.9
        <= check_and_compute_recall(widened, vectors, query_ids, 10)
    )
    assert sorted(
        index.search(queries_df.repartition(5), 10, beam=20).collect()
    ) == sorted(widened)


@pytest.mark.parametrize("dimensions", [64, 384])
def test_graph_search_count_scales_subquadratically_for_clustered_vectors(
    spark, dimensions
):
    def count_graph_searches(n_rows):
        rng = np.random.default_rng(4)
        centroids = rng.normal(size=(n_rows // 50, dimensions))
        vectors = rng.choice(centroids, n_rows) + 0.5 * rng.normal(
            size=(n_rows, dimensions)
        )
        vectors = vectors.astype(np.float32).astype(float)
        df = embeddings(spark, list(enumerate(vectors.tolist())))
        results_df = VectorIndex.build(df, shard_vectors=200).search(
            df.filter("vec_id % 20 = 0"), 10
        )
        assert (
            check_and_compute_recall(
                results_df.collect(), vectors, range(0, n_rows, 20), 10
            )
            >= 0.9
        )
        return max(
            get_plan_metrics(
                results_df, "Exchange", "shuffleRecordsWritten", "embedding"
            )
        )

    assert count_graph_searches(4000) <= 10 * count_graph_searches(800)


def test_probes_enough_regions_for_unclustered_vectors(spark):
    vectors = (
        np.random.default_rng(5)
        .normal(size=(3000, 64))
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    results_df = VectorIndex.build(df, shard_vectors=150, sample_vectors=1000).search(
        df.filter("vec_id % 5 = 0"), 10
    )
    assert (
        check_and_compute_recall(results_df.collect(), vectors, range(0, 3000, 5), 10)
        >= 0.9
    )


def test_skewed_region_is_split_into_shards_and_every_row_is_indexed(spark):
    vectors = np.random.default_rng(6).normal(size=(1800, 8))
    vectors[::3] = vectors[0]
    index = VectorIndex.build(
        embeddings(spark, list(enumerate(vectors.tolist()))), shard_vectors=100
    )
    shards = index.shards.select("region", "ids").collect()
    assert sorted(vec_id for shard in shards for vec_id in shard.ids) == list(
        range(1800)
    )
    regions_with_duplicates = [
        shard.region for shard in shards if any(vec_id % 3 == 0 for vec_id in shard.ids)
    ]
    assert len(regions_with_duplicates) >= 6 and len(set(regions_with_duplicates)) == 1
    assert max(len(shard.ids) for shard in shards) < 200


def test_returns_k_results_when_regions_are_smaller_than_k(spark):
    vectors = [[math.cos(i), math.sin(i), 1][: 2 + i % 2] for i in range(40)]
    df = embeddings(spark, list(enumerate(vectors)))
    index = VectorIndex.build(df, shard_vectors=4)
    assert index.search(df, 12).count() == 40 * 12
    assert index.search(df.filter("false"), 12).collect() == []


def test_regions_are_assigned_by_direction_regardless_of_magnitude():
    regions = Regions(np.eye(3))
    vectors = np.array([[1e300, 3e300, 2e300], [2e-300, 1e-300, 3e-300], [0, 0, 0]])
    assert regions.nearest(vectors, 2).tolist() == [[1, 2], [2, 0], [0, 1]]
    true_neighbours = np.array([[0, 9, 1], [1, 0, 9], [9, 1, 0]])
    assert [
        regions.sufficient_visits(vectors, true_neighbours, min_recall)[0]
        for min_recall in (0.8, 0.95, 1)
    ] == [1, 2, 2]
    assert len(Regions.fit(np.ones((50, 3)), 8).centres) == 1


def test_sufficient_beam_is_not_widened_even_when_all_scores_tie():
    vectors = np.column_stack(
        [np.ones(600), np.random.default_rng(3).normal(size=(600, 3))]
    )
    graph = Graph.build(vectors)
    assert (
        graph.sufficient_beam(vectors[:32], 10, 64, 0.9)
        == graph.sufficient_beam(np.eye(4)[:1], 10, 64, 1)
        == 64
    )


def test_exact_search_breaks_ties_between_distinct_vectors_by_id(spark):
    df = embeddings(spark, [(vec_id, [1, vec_id]) for vec_id in range(100)])
    results = VectorIndex.build(df).search_exactly(df.filter("vec_id = 0"), 3).collect()
    assert [row.vec_id for row in sorted(results)] == [1, 2, 3]


def test_search_skips_invalid_rows_and_returns_all_valid_neighbours(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    valid_rows = [
        (0, [1, 0]),
        (2, [2, 5]),
        (1, [2, -5]),
        (1, [2, -5]),
        (3, [-3e38, 1]),
        (4, [1]),
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1, 1])]
    )
    results = (
        VectorIndex.build(df)
        .search(df.filter("vec_id = 0 OR vec_id > 4"), 20)
        .collect()
    )
    assert [row[:3] for row in sorted(results)] == [
        (0, 1, 1),
        (0, 2, 2),
        (0, 3, 4),
        (0, 4, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        VectorIndex.build(embeddings(spark, rows))
        .search(embeddings(spark, rows), 5)
        .collect()
        == []
    )


def test_recall_on_embeddings_table(spark, small_tables):
    rows = sorted(
        read_table_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        check_and_compute_recall(
            nearest_vectors(spark, small_tables).collect(),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.95
    )
