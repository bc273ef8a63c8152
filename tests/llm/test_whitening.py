"""Test whitening against a NumPy reference computed on the full matrix."""

from math import inf, nan

import numpy as np
import pytest

from skyweave.llm import row_blocks
from skyweave.llm.row_blocks import RowBlocks
from skyweave.llm.whitening import Whitening, identity_error
from tests.sky import make_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 1.0, 1.0, 1.0],
    [nan] * 5,
    [1.0, 1.0, -inf, 1.0, 1.0],
    [1.0, 2.0],
]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(row_blocks, "VALUES_PER_BLOCK", 35)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_SLAB", 36)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 1)


def test_multi_block_whitening_matches_numpy_with_large_mean_and_dirty_input(
    spark, small_blocks
):
    rng = np.random.default_rng(0)
    distinct = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 1e8
    vectors = np.vstack([distinct, [distinct[0]] * 100])
    rows = [
        *enumerate(vectors.tolist()),
        (0, vectors[0].tolist()),
        (None, vectors[0].tolist()),
    ]
    df = make_dataframe(
        spark, [*rows, *((-1, vector) for vector in INVALID_EMBEDDINGS)], SCHEMA
    ).repartition(3)
    df = df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("row", "index", "vector", "whitened"))
    )

    model = Whitening.fit(df, n_components=3)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.moments.n == 200
    assert model.explained == pytest.approx(
        variances[:1:-1] / variances.sum(), rel=1e-9
    )
    assert np.abs(axes[:, :1:-1].T @ model.axes) == pytest.approx(np.eye(3), abs=1e-9)

    transformed_df = model.transform(df)
    actual = transformed_df.collect()
    expected = (
        (vectors - distinct.mean(axis=0)) @ model.axes / np.sqrt(variances[:1:-1])
    )
    assert transformed_df.columns == df.columns and len(actual) == len(rows)
    assert [row.whitened for row in actual] == pytest.approx(
        expected[[row.vec_id or 0 for row in actual]], abs=1e-6
    )
    assert identity_error(transformed_df) < 1e-9


def test_scatter_matrix_blocks_are_balanced_across_tasks(spark, small_blocks):
    ones_df = spark.range(7 * 36).selectExpr("array_repeat(1D, 5) AS vector")
    (slab,) = RowBlocks(ones_df, "vector", np.zeros(5))._slabs()
    partials_df = row_blocks._from_block_matrix(
        slab.staggered().transpose().multiply(slab.staggered(stride=slab.lanes))
    )
    rows_per_task = partials_df.selectExpr(
        "spark_partition_id()", "values[0]"
    ).collect()
    assert sorted(map(tuple, rows_per_task)) == [(task, 7) for task in range(36)]


def test_drops_zero_variance_components_and_keeps_tied_axes_orthogonal(spark):
    square_df = make_dataframe(
        spark,
        enumerate([x, y, 7] for x in (0, 2) for y in (0, 2)),
        "vec_id bigint, embedding array<int>",
    )
    model = Whitening.fit(square_df, n_components=16)
    assert model.moments.sums == [4, 4, 28] and model.explained.tolist() == [0.5, 0.5]
    assert model.axes.T @ model.axes == pytest.approx(np.eye(2))
    assert model.transform(square_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, [2.0, 3.0])] * 2], ids=["empty", "one vector"]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, rows):
    df = make_dataframe(spark, rows, SCHEMA)
    transformed_df = Whitening.fit(df).transform(df)
    assert [row.whitened for row in transformed_df.collect()] == [[]] * len(rows)
    assert identity_error(transformed_df) == 0
