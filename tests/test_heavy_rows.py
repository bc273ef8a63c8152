"""Test that payloads are shuffled at most once, and unused ones never, even with broadcast joins disabled."""

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from skyweave.operators import joins
from skyweave.operators.crossmatch import (
    with_checked_ids,
    with_payloads,
    with_payloads_by_cell,
)
from skyweave.operators.sieve import prefilter_by_keys
from skyweave.plans import estimates, exchange, payloads, runs
from skyweave.session import setting
from tests.plans import get_plan_metrics, get_query_plan
from tests.sky import make_dataframe, to_sorted_tuples
from tests.small_sky import TABLES
from tests.tables import write_tables

IMAGE_COLUMN_PATTERN = re.compile(r"image_array#|\b(image_)?image#")
SPECTRUM_COLUMN_PATTERN = re.compile(r"spectrum_flux#|\b(spec_)?spectrum#")


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path, **TABLES)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def get_shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def is_summed_after_row_filter(plan):
    """Return whether the row_id filter precedes the pixel sum. Plans list operators from the scans up."""
    after_scan = plan[re.search(r"ReadSchema: .*image_array", plan).end() :]
    return re.search(
        r"Condition : .*row_id#\d+L >=", after_scan
    ).start() < after_scan.index("aggregate(image_array")


def test_payload_join_by_cell_splits_skewed_cell_with_minimal_replication(spark):
    def make_survey(row_id_expr, decl_offset):
        df = spark.range(2000).selectExpr(
            f"{row_id_expr} AS row_id",
            f"id + {decl_offset} AS decl",
            "array(id) AS payload",
        )
        return df.selectExpr("*", "0D AS ra", "5L AS healpix")

    # The surveys have similar positions but unrelated row id orderings.
    surveys = {
        "deep": make_survey("id * 7919 % 2003", "0.1D"),
        "wide": make_survey("id", "0D"),
    }
    pairs_df = spark.range(2000).selectExpr(
        "id * 7919 % 2003 AS deep_row_id", "id AS wide_row_id", "5L AS cell"
    )
    merged_df = with_payloads_by_cell(pairs_df, surveys, "cell").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = merged_df.collect()
    assert len(rows) == 2000 and all(
        row.deep_payload == row.wide_payload for row in rows
    )
    assert len({row.task for row in rows}) == 8
    assert get_plan_metrics(
        merged_df, "Exchange", "shuffleRecordsWritten", "payload"
    ) == [2000, 2000]


def test_partition_sizing_accounts_for_payload_fan_out(spark):
    records_df = spark.range(40).selectExpr(
        "id AS row_id", "array_repeat(id, 32768) AS payload"
    )
    # Each pair gets a 256 KiB payload, and half of the pairs reference the same record.
    pairs_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 40) AS deep_row_id"
    )
    joined_df = with_payloads(pairs_df, {"deep": records_df})
    actual = to_sorted_tuples(
        joined_df.selectExpr("id", "deep_payload[int(id)]", "spark_partition_id()")
    )
    assert [row[:2] for row in actual] == to_sorted_tuples(pairs_df)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 1500


def test_prefilter_is_exact_for_row_ids_and_has_no_false_negatives_for_strings(spark):
    df, keys_df = spark.range(-50_000, 50_000), spark.range(-900, 40_000, 7)
    assert to_sorted_tuples(prefilter_by_keys(df, keys_df)) == to_sorted_tuples(keys_df)
    df, keys_df = (side.selectExpr("string(id) AS name") for side in (df, keys_df))
    assert (
        set(to_sorted_tuples(keys_df))
        <= set(actual := to_sorted_tuples(prefilter_by_keys(df, keys_df)))
        and len(actual) < 1.01 * keys_df.count()
    )


def test_band_stats_and_prefilter_do_not_shuffle_image_rows(spark, tables):
    assert not get_shuffled_columns(
        get_query_plan(payloads.image_band_stats(spark, tables))
    )
    assert "row_id" not in str(
        get_shuffled_columns(
            get_query_plan(estimates.approx_match_prefilter(spark, tables))
        )
    )


def test_mismatched_object_id_raises(spark):
    fetched_df = make_dataframe(
        spark, [(1, 1), (2, 3)], "deep_object_id bigint, deep_paired_id bigint"
    )
    with pytest.raises(
        PySparkException, match="fetched deep object 2 for a pair with object 3"
    ):
        with_checked_ids(fetched_df, ["deep"]).collect()
