"""Tests for coordinate lookup by object id, including id sets too large to broadcast."""

import pytest

from skyweave.operators.joins import lookup_join
from skyweave.operators.lookup import lookup_coordinates
from skyweave.session import setting
from tests.plans import get_plan_metrics
from tests.sky import make_dataframe

RECORDS_SCHEMA = "row_id bigint, object_id string"
CATALOG_SCHEMA = "object_id string, ra double, decl double, healpix int"


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def numbered(spark, n_rows, object_id_expr="id"):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id AS row_id", f"{object_id_expr} AS object_id"
    )


def as_catalog(df):
    return df.selectExpr(
        "object_id",
        "row_id / 1e3 AS ra",
        "row_id / 1e4 AS decl",
        "int(row_id % 7) AS healpix",
    )


def test_catalog_shuffle_contains_only_ids_and_coordinates(spark):
    result_df = lookup_coordinates(
        numbered(spark, 100), as_catalog(numbered(spark, 5000))
    )
    assert len(result_df.collect()) == 100
    # A row takes eight bytes for each of its four columns, plus eight for the null bitmap.
    assert max(get_plan_metrics(result_df, "Exchange", "dataSize", "decl")) == 5000 * 40


def test_hot_key_on_both_sides_triggers_skew_handling_in_both_joins(spark):
    records_df = numbered(spark, 60_000, "if(id % 2 = 0, 0, id)")
    with (
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"),
    ):
        result_df = lookup_coordinates(records_df, as_catalog(records_df))
        assert len(result_df.collect()) == 60_000
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_null_duplicate_and_unmatched_ids_get_null_coordinates(spark):
    # The ids and positions are synthetic.
    records_df = make_dataframe(
        spark,
        enumerate(["once", "once", "twice", "unlisted", None, ""]),
        RECORDS_SCHEMA,
    )
    catalog_rows = [
        ("once", 1.0, 2.0, 3),
        *[("twice", 4.0, 5.0, 6)] * 2,
        (None, 7.0, 8.0, 9),
        ("", None, 0.0, 1),
    ]
    catalog_df = make_dataframe(spark, catalog_rows, CATALOG_SCHEMA)
    assert sorted(lookup_coordinates(records_df, catalog_df).collect()) == [
        (0, "once", 1.0, 2.0, 3, 1),
        (1, "once", 1.0, 2.0, 3, 1),
        (2, "twice", None, None, None, 2),
        (3, "unlisted", None, None, None, 0),
        (4, None, None, None, None, 0),
        (5, "", None, 0.0, 1, 1),
    ]
    assert (
        lookup_coordinates(
            make_dataframe(spark, [], RECORDS_SCHEMA), catalog_df
        ).collect()
        == []
    )
    assert [
        row.n_catalog_rows
        for row in lookup_coordinates(
            records_df, make_dataframe(spark, [], CATALOG_SCHEMA)
        ).collect()
    ] == [0] * 6


@pytest.mark.parametrize(
    "how", ["inner", "left", "left_semi", "left_anti", "right", "full"]
)
def test_lookup_join_returns_same_rows_with_and_without_digest(spark, how):
    key_exprs = ["nullif(id % 5, 4) AS one", "string(id % 2) AS other"]
    df = spark.range(7).selectExpr("id", *key_exprs)
    lookup_df = spark.range(3, 18, 2).selectExpr("id AS value", *key_exprs)
    with_digest_df, without_digest_df = (
        lookup_join(df, lookup_df, ["one", "other"], how, send_digest=enabled)
        for enabled in (True, False)
    )
    assert without_digest_df.schema == with_digest_df.schema
    assert sorted(without_digest_df.collect(), key=repr) == sorted(
        with_digest_df.collect(), key=repr
    )
