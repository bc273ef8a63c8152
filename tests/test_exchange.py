"""Tests for ingesting external surveys from plain folders, file lists and monthly deliveries."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from skyweave import (
    FiledRecords,
    ForeignMatch,
    ForeignSurvey,
    fetch_listed,
)
from skyweave.operators import crossmatch
from skyweave.plans import exchange
from skyweave.session import setting
from skyweave.sources import files
from tests.plans import get_plan_metrics
from tests.sky import ARCSEC, make_arrow_table, make_dataframe, to_sorted_tuples
from tests.tables import make_cutout, spectrum, corrupt_files, write_tables
from tests.test_runs import read_report, snapshot_mtimes


def write_files(folder, schema, **rows_by_name):
    folder.mkdir()
    for name, rows in rows_by_name.items():
        pq.write_table(
            make_arrow_table(rows, schema), folder / f"{name}.parquet", row_group_size=1
        )
    return str(folder)


def test_foreign_match_aligns_and_merges_without_copying_or_reading_unmatched_payloads(
    spark, tmp_path
):
    deep_dir = write_files(
        tmp_path / "deep",
        "row_id string, RA string, `dec.j2000` double, light array<float>",
        a=[],
        **{
            "b+": [("own", "20.0", 1.0, [2.0])],
            "b é": [("lost", None, 1.0, [0.0]), ("own", "10.0", 1.0, [1.0])],
        },
    )
    wide_dir = write_files(
        tmp_path / "wide",
        "ra double, dec double, light array<array<float>>",
        one=[(20.0, 1 + 5 * ARCSEC, [[9.0]])],
        two=[(20.0, 1.0, [[7.0]]), (10.0, 1 + ARCSEC / 2, [[6.0]])],
        zero=[(20.0, 1.0, [[8.0]])],
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    surveys = {
        "deep": ForeignSurvey(deep_dir, "RA", "dec.j2000", cell=None),
        "wide": ForeignSurvey(wide_dir, cell=None),
    }
    match = ForeignMatch(spark, surveys)
    aligned_df = match.aligned().rows.select(
        "deep_place", "deep.row_id", "deep.light", "wide_place", "wide.light"
    )
    assert sorted(aligned_df.collect()) == [
        (1, "own", [1], 2, [[6]]),
        (2, "own", [2], 1, [[7]]),
    ]
    assert sorted(get_plan_metrics(aligned_df, "Scan", "numFiles", "light")) == [1, 2]
    assert match.aligned()["deep"].columns == ["row_id", "RA", "dec.j2000", "light"]

    merged_df = match.merged()
    rows = sorted((row.ra, row.light, row.row_id) for row in merged_df.collect())
    assert rows == [(10, [[6]], "own"), (20, [[7]], "own")]
    # When payload column names collide, the overridden column is never read.
    assert get_plan_metrics(merged_df, "Scan", "numFiles", "light") == [1]
    assert list(match.file_counts().values()) == [2, 1, 1, 2]
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_foreign_survey_requires_files_and_coordinate_columns(spark, tmp_path):
    for folder in (f"{tmp_path}/absent", write_files(tmp_path / "empty", "")):
        with pytest.raises(FileNotFoundError):
            ForeignMatch(spark, dict.fromkeys("ab", folder))
    with pytest.raises(ValueError, match="no coordinate column dec, healpix"):
        ForeignMatch(
            spark,
            dict.fromkeys(
                "ab", write_files(tmp_path / "flat", "ra double", a=[(1.0,)])
            ),
        )


def test_selection_and_fetch_read_only_requested_files(spark, tmp_path):
    paths = ["spec/a/1.h5", "spec/a/2.h5", "spec/b/ %=:.h5"]
    tables = write_tables(
        tmp_path / "tables",
        spec_catalog=[(n, str(n), 10.0 * n, 0.0, 5) for n in range(3)],
        image_catalog=[
            (0, 0, 0.0, 1.5 * ARCSEC, 5),
            (1, 1, 0.0, 0.0, 5),
            (2, 2, 20.0, 0.0, 5),
        ],
        spec_records=[
            spectrum(n, f"b'{n}'", file_path=path) for n, path in enumerate(paths)
        ],
        image_records=[
            make_cutout(n, n, file_path=f"image/{name}")
            for n, name in enumerate(("x", "y", "x"))
        ],
        survey_configs=[
            (1, "spec", "", "test", "spec/a/*", False),
            (2, "spec", "", "train", "spec/b/*", True),
            (3, "image", "x", "test", "image/x", False),
            (4, "image", "y", "train", "image/y", True),
        ],
    )
    output = tmp_path / "output"
    store = FiledRecords.write(
        exchange.read_records(spark, tables, "spec"), f"{output}/raw/spec"
    )
    partition_dirs = {
        row.file_path: output / f"raw/spec/file_key={row.file_key}"
        for row in store.files.collect()
    }
    corrupt_files(partition_dirs[paths[2]])
    selection = {
        "spec_config": "",
        "spec_split": "test",
        "image_config": "x",
        "image_split": "test",
    }
    fetched_df = exchange.config_match_fetch(
        spark, tables, str(output), **selection, radius_arcsec=2
    )
    assert to_sorted_tuples(fetched_df) == [
        ("", "test", "image", "image/x", 1, 1, 50),
        ("", "test", "spec", paths[0], 1, 1, 5),
    ]
    assert read_report(output) == {
        "files_fetched": 2,
        "files_skipped": 3,
        "splits_without_files": 0,
    }

    corrupt_files(partition_dirs[paths[0]])
    fetch_lists = [(paths[1], ["0", "b'1'", "1"]), ("nowhere", ["1"])]
    fetch_lists = make_dataframe(
        spark, fetch_lists, "file_path string, object_ids array<string>"
    )
    assert to_sorted_tuples(
        fetch_listed(store, fetch_lists), "key_no", "record.spectrum_flux"
    ) == [(2, [1, 4]), (3, [1, 4])]


@pytest.mark.parametrize("task_bytes", [1, 128 << 20])
def test_pair_is_fetched_once_across_splits(spark, tmp_path, monkeypatch, task_bytes):
    monkeypatch.setattr(crossmatch, "PAYLOAD_BYTES_PER_TASK", task_bytes)
    ids_by_survey = {"deep": [1, 1, 2, None, 3], "wide": [1, 2, 3]}
    schema = "row_id bigint, object_id bigint, file_path string, light array<int>"
    stores = {
        name: FiledRecords.write(
            make_dataframe(
                spark,
                [
                    (n, key, f"file{key}", [n] if n else None)
                    for n, key in enumerate(object_ids)
                ],
                schema,
            ),
            str(tmp_path / name),
        )
        for name, object_ids in ids_by_survey.items()
    }
    catalog_rows = [(key, float(key or 1), 0.0, 5) for key in (1, 2, 3, None)]
    catalog_df = make_dataframe(
        spark, catalog_rows, "object_id bigint, ra double, decl double, healpix bigint"
    )
    splits = [
        ("", "a", "file1"),
        ("x", "a", "file1"),
        ("x", "b", "file1"),
        ("x", "b", "file2"),
        ("x", "b", "fileNone"),
    ]
    selected_files = {
        "deep": make_dataframe(
            spark, splits, "config string, split_name string, file_path string"
        ),
        "wide": stores["wide"].files,
    }
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matched_df = exchange.match_selections(
            stores, dict.fromkeys(ids_by_survey, catalog_df), selected_files
        )
        actual = sorted(
            (row.config, row.split_name, row.deep.row_id, row.wide.light)
            for row in matched_df.collect()
        )
    assert actual == [
        (*split[:2], row_id, None) for split in splits[:3] for row_id in (0, 1)
    ] + [("x", "b", 2, [1])]
    assert get_plan_metrics(
        matched_df, "SortMergeJoin", "numOutputRows", "deep_record"
    ) == [3, 3]


def test_fetched_files_summary_scans_pairs_once(spark, tmp_path):
    rows = [
        (
            None,
            "train",
            ("s", 1, [1.0, None, float("nan")]),
            ("i", 7, [[[2.0, 3.0], None]]),
        ),
        (None, "train", ("s", 2, None), ("i", 7, [[[2.0, 3.0], None]])),
    ]
    schema = """config string, split_name string,
        spec struct<file_path: string, row_id: bigint, spectrum_flux: array<float>>,
        image struct<file_path: string, row_id: bigint, image_array: array<array<array<float>>>>"""
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "matched"))
    summary_df = exchange._summarize_fetched_files(
        spark.read.parquet(str(tmp_path / "matched"))
    )
    assert sorted(summary_df.collect()) == [
        ("", "train", "image", "i", 2, 1, 5),
        ("", "train", "spec", "s", 2, 2, 1),
    ]
    assert get_plan_metrics(summary_df, "Scan", "numOutputRows", "config") == [2]


def test_monthly_deliveries_use_utc_and_append_incrementally(spark, tmp_path):
    uploads = [("old", 3, 31, 23), ("old", 5, 1, 0), ("new", 4, 1, 0)]
    tables = write_tables(
        tmp_path / "tables",
        spec_catalog=[(n, str(n), 1.0, 0.0, 5) for n in range(3)],
        spec_records=[
            spectrum(n, str(n), file_path=path)
            for n, path in enumerate(("new", "old", "unlisted"))
        ],
        repo_files=[
            (path, 1, datetime(2024, *time, tzinfo=UTC)) for path, *time in uploads
        ],
    )
    output = f"{tmp_path}/output"
    columns = ("object_id", "delivery", "object_group_id")
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        march_df = exchange.survey_append(spark, tables, output, last_month="2024-03")
    assert to_sorted_tuples(march_df, *columns) == [("1", "2024-03", 0)]
    assert to_sorted_tuples(
        exchange.survey_append(spark, tables, output), *columns
    ) == [("0", "2024-04", 1), ("1", "2024-03", 0)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine"), "row_id", "reason"
    ) == [(2, "unlisted_file")]
