"""Feeds in shuffled files, with a stop and a replayed batch, end in the same result as one batch."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyweave.operators.growing import IncrementalSources
from skyweave.sources.batches import BatchFolders
from skyweave.sources.schemas import TABLE_SCHEMAS
from skyweave.streaming import detections, detections_sql, feeds, surveys, surveys_sql
from tests.comparison import assert_same_rows, run_sql
from tests.sky import ARCSEC, make_arrow_table, make_dataframe, to_sorted_tuples
from tests.small_sky import TABLES
from tests.tables import EDGE_CASE_ROWS, at, write_tables

STREAMING_CASES = [
    (detections.stream_match, detections_sql.STREAM_MATCH, "detections"),
    (
        detections.stream_nightly_report,
        detections_sql.STREAM_NIGHTLY_REPORT,
        "detections",
    ),
    (
        detections.stream_object_history,
        detections_sql.STREAM_OBJECT_HISTORY,
        "detections",
    ),
    (detections.stream_coincidences, detections_sql.STREAM_COINCIDENCES, "detections"),
    (detections.stream_new_sources, detections_sql.STREAM_NEW_SOURCES, "detections"),
    (surveys.stream_matched_load, surveys_sql.STREAM_MATCHED_LOAD, "spec_records"),
    (surveys.stream_index_upsert, surveys_sql.STREAM_INDEX_UPSERT, "catalog_changes"),
]


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    STREAMING_CASES,
    ids=[job.__name__ for job, _, _ in STREAMING_CASES],
)
def test_order_stops_and_replays_do_not_matter(
    job, statement, table, spark, tiny_tables, tmp_path, monkeypatch
):
    whole = write_tables(tmp_path / "whole", tiny_tables, **EDGE_CASE_ROWS)
    arriving = shutil.copytree(
        whole, tmp_path / "arriving", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    feed = arriving / f"{table}.parquet"
    output = str(tmp_path / "output")
    feed.mkdir()
    rows = pq.read_table(f"{whole}/{table}.parquet")
    newest_first = np.arange(rows.num_rows)[::-1]

    commit = BatchFolders.add

    def commit_and_stop(self, *arguments, **options):
        commit(self, *arguments, **options)
        if (tmp_path / "output/_progress").exists():
            raise InterruptedError

    pq.write_table(rows.take(newest_first[::2]), feed / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchFolders, "add", commit_and_stop)
        job(spark, str(arriving), output)
    pq.write_table(rows.take(newest_first[1::2]), feed / "second.parquet")
    assert_same_rows(
        job(spark, str(arriving), output).toArrow(), run_sql(statement, whole)
    )


def test_a_feed_with_an_interval_runs_until_it_is_stopped(spark, tiny_tables, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pace = feeds.Pace(interval="1 second")
        running = pool.submit(
            detections.stream_match, spark, tiny_tables, str(tmp_path), pace=pace
        )
        while (
            not running.done()
            and not (tmp_path / "_progress/matches/commits/0").exists()
        ):
            time.sleep(0.2)
        spark.streams.active[0].stop()
        assert_same_rows(
            running.result().toArrow(),
            run_sql(detections_sql.STREAM_MATCH, tiny_tables),
        )
        assert not spark.streams.active


def make_empty_stream_source(tmp_path, table):
    """The small sky's tables with a folder, still empty, in place of one; and a function that delivers rows to it."""
    whole = write_tables(tmp_path / "whole", **TABLES)
    arriving = shutil.copytree(
        whole, tmp_path / "arriving", ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (feed := arriving / f"{table}.parquet").mkdir()
    return str(arriving), lambda name, rows: pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table]), feed / name
    )


def test_a_source_is_renamed_in_every_region_that_it_spans(spark, tmp_path):
    def sightings(*rows):
        rows = [(row_id, ra * ARCSEC, 1.0, at(row_id)) for row_id, ra in rows]
        return make_dataframe(
            spark, rows, "row_id bigint, ra double, decl double, observed_at timestamp"
        )

    # Regions meet at ra 0. The later batches each touch only one side.
    sources = IncrementalSources(spark, str(tmp_path), link_arcsec=1.0)
    sources.add(
        sightings(*((10 + step, 0.9 * step) for step in range(-3, 4)), (30, -4.5)), 0
    )
    sources.add(sightings((1, 3.6)), 1)
    sources.add(sightings((20, -3.6), (7, -2.7)), 2)
    assert to_sorted_tuples(sources.read(), "source_id", "n_detections") == [(1, 10)]
