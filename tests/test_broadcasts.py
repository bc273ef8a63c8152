"""Test that a table is broadcast only if it is within both the row count and byte size limits."""

import pytest

from skyweave.operators import joins
from skyweave.operators.joins import broadcast_if_small, is_small
from tests.plans import get_query_plan


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 400)",
        "binary(repeat('x', 800))",
        "sequence(1L, 100L)",
        "array(array(repeat('x', 800), NULL), NULL)",
        "map('key', repeat('x', 800))",
        "named_struct('a.b', array(named_struct('text', repeat('x', 800))))",
    ],
)
def test_size_estimate_handles_nested_types_and_nulls(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 3000)
    df = spark.range(10).selectExpr(
        "id", f"if(id % 2 = 0, {value}, NULL) AS `a.value`", "string(NULL) AS note"
    )
    assert [is_small(df.filter(f"id < {n_rows}"), n_rows) for n_rows in (0, 4, 10)] == [
        True,
        True,
        False,
    ]


def test_size_check_skips_scan_when_row_count_and_schema_suffice(spark):
    unreadable_df = spark.range(1).selectExpr(
        *(f"bigint(raise_error('read')) AS c{n}" for n in range(20))
    )
    assert is_small(unreadable_df, 1000) and not is_small(
        unreadable_df, joins.MAX_BROADCAST_ROWS
    )
    assert not is_small(
        unreadable_df.selectExpr("string(c0) AS text"), joins.MAX_BROADCAST_ROWS + 1
    )


@pytest.mark.parametrize("length, is_broadcast", [(1, True), (200, False)])
def test_wide_rows_use_shuffle_join_regardless_of_compression(
    spark, tmp_path, length, is_broadcast
):
    spark.range(900_000).selectExpr(
        "id", f"repeat('x', {length}) AS note"
    ).write.parquet(f"{tmp_path}/notes")
    df = spark.read.parquet(f"{tmp_path}/notes")
    assert (
        "Broadcast"
        in get_query_plan(spark.range(10**9).join(broadcast_if_small(df), "id"))
    ) == is_broadcast
