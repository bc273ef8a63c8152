"""Tests for job outputs, failure handling, idempotency and resuming interrupted runs."""

import json

import pytest

from skyweave import load_config, open_dataset, resolve_config
from skyweave.cli import main
from skyweave.operators.changes import StoredIndex
from skyweave.plans import ingest, repository, runs, runs_sql, updates
from skyweave.sources import datasets
from skyweave.sources.batches import BatchFolders
from skyweave.sources.schemas import TABLE_SCHEMAS
from skyweave.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.sky import make_dataframe, to_sorted_tuples
from tests.tables import (
    SPEC_FILE,
    at,
    make_cutout,
    spectrum,
    corrupt_files,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(
        tmp_path / "tables",
        spec_catalog=[
            (1, "1", 10.0, 0.0, 5),
            (2, "2", 50.0, 0.0, 6),
            (3, "2", 90.0, 0.0, 7),
        ],
        image_catalog=[
            (1, 1, 10.0, 0.0, 5),
            (2, 2, 50.0, 0.0, 5),
            (3, 3, 90.0, 0.0, 7),
        ],
        spec_records=[
            spectrum(1, "b'1'"),
            spectrum(2, "2"),
            spectrum(3, "3"),
            spectrum(4, "1", spectrum_ivar=[]),
        ],
        image_records=[
            make_cutout(1, 1),
            make_cutout(2, 2),
            make_cutout(3, 2),
            make_cutout(4, 9),
        ],
        ir_sources=[(1, "a", 10.0, 0.0, 5, 0), (2, "b", 70.0, 0.0, 5, 1)],
        ir_index=[
            ("a", 10.0, 0.0, 5, 0),
            ("b", 70.0, 0.0, 5, 1),
            ("withdrawn", 50.0, 0.0, 6, 0),
        ],
        survey_configs=[
            (
                1,
                "spec",
                "all",
                "train",
                "spec/*/healpix=*/*.hdf5",
                True,
                "Spectra",
                "spec.example",
                "",
                "Cite us",
            ),
            (2, "spec", "draft", "train", None, False),
        ],
        repo_files=[
            (SPEC_FILE, 1, at(0)),
            *(
                (f"ir/healpix=5/object_group_id={group}/a.parquet", 10**group, at(0))
                for group in (0, 1)
            ),
        ],
        id_requests=[(1, "spec", SPEC_FILE, ["1", "8", None])],
        catalog_changes=[(1, 1, "upsert", 50.0, 0.0, 1.0, at(0), at(0))],
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def snapshot_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def fail_before_publishing(monkeypatch, dataset_name):
    """Simulate a cluster failure after a dataset's files are written but before it is published."""
    original_write_info = datasets.write_info

    def write_info_or_fail(rows, path, info=None):
        if f"_unfinished-{dataset_name}-" in path:
            raise InterruptedError
        original_write_info(rows, path, info)

    monkeypatch.setattr(datasets, "write_info", write_info_or_fail)


def test_ingest_writes_partitions_metadata_and_quarantine(spark, tables, output):
    ingest.spectra_ingest(spark, tables, str(output))
    assert (output / "dataset/split=train/programme=legacy/file_cell=1175").is_dir()
    assert open_dataset(spark, f"{output}/dataset").first().spectrum["lambda"] == [
        4000.0,
        5500.0,
    ]
    assert datasets.read_metadata(spark, f"{output}/dataset")["citation"] == "Cite us"
    assert to_sorted_tuples(
        open_dataset(spark, f"{output}/quarantine"), "row_id", "reason"
    ) == [(4, "unequal_spectrum_lists")]


def test_ingest_fails_without_an_input_file(spark, tmp_path):
    (tmp_path / "image_records.parquet").mkdir()
    with pytest.raises(FileNotFoundError):
        ingest.images_ingest(spark, str(tmp_path))


def test_add_coordinates_raises_in_strict_mode_and_quarantines_otherwise(
    spark, tables, output
):
    with pytest.raises(ValueError, match="2 spec records"):
        ingest.spectra_add_coordinates(spark, tables, str(output), strict=True)
    assert not output.exists()
    for _ in range(2):
        assert to_sorted_tuples(
            ingest.spectra_add_coordinates(spark, tables, str(output)), "row_id"
        ) == [(1,), (4,)]
    assert to_sorted_tuples(
        open_dataset(spark, f"{output}/quarantine"), "row_id", "n_catalog_rows"
    ) == [(2, 2), (3, 0)]


def test_single_cell_match_fails_on_unexpected_match_count(spark, tables):
    with pytest.raises(ValueError, match="expected 25 matches, found 2"):
        runs.single_cell_match(spark, tables, expected_matches=25)


def test_interrupted_run_reuses_completed_stages(spark, tables, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publishing(patch, "merged")
        runs.raw_to_matched_run(spark, tables, str(output))
    mtimes_before = snapshot_mtimes(output)
    stage_counts_df = runs.raw_to_matched_run(
        spark, tables, str(output), expected_matches=1
    )
    assert to_sorted_tuples(stage_counts_df) == [
        ("image", 4, 4, 3, 3, 1, 1),
        ("spec", 4, 3, 1, 1, 1, 1),
    ]
    assert mtimes_before.items() < snapshot_mtimes(output).items()
    (merged_row,) = open_dataset(spark, f"{output}/merged").collect()
    assert (merged_row.spectrum.flux, merged_row.image[4].band) == ([1.0, 4.0], "Y")
    quarantined_rows = to_sorted_tuples(
        open_dataset(spark, f"{output}/quarantine/spec"), "row_id", "stage"
    )
    assert quarantined_rows == [(2, "place"), (3, "place"), (4, "shape")]


def test_crossmatch_interrupted_mid_write_resumes_without_rewriting_cells(
    spark, tiny_tables, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publishing(patch, "batch-1")
        runs.crossmatch_resume(spark, tiny_tables, str(output))
    mtimes_before = snapshot_mtimes(output)
    manifest_df = runs.crossmatch_resume(
        spark, tiny_tables, str(output), first_cells=20
    )
    assert_same_rows(
        manifest_df.toArrow(), run_sql(runs_sql.CROSSMATCH_RESUME, tiny_tables)
    )
    assert mtimes_before.items() < snapshot_mtimes(output).items()
    assert (
        spark.read.parquet(f"{output}/pairs").count()
        == manifest_df.selectExpr("sum(n_kept)").first()[0]
    )


def test_file_selection_reports_bytes_and_missing_files(spark, tables, output):
    repository.partition_file_selection(spark, tables, str(output))
    assert read_report(output) == {
        "wanted_partitions_without_file": 1,
        "bytes_to_fetch": 1,
        "bytes_skipped": 10,
    }


def test_config_defaults_to_train_and_empty_config_is_reported_and_fails_to_load(
    spark, tables, output
):
    assert load_config(spark, tables, "spec").count() == 4
    repository.config_files(spark, tables, str(output))
    assert read_report(output) == {
        "n_configs_without_files": 1,
        "configs_without_files": ["spec/draft"],
    }
    assert to_sorted_tuples(resolve_config(spark, tables, "spec")) == [(SPEC_FILE,)]
    for loader in (load_config, resolve_config):
        with pytest.raises(FileNotFoundError):
            loader(spark, tables, "spec", "draft")
    with pytest.raises(ValueError, match="split 'test'"):
        load_config(spark, tables, "spec", split="test")


def test_strict_lookup_fails_on_missing_and_malformed_ids(spark, tables):
    with pytest.raises(LookupError, match="1 requested ids are absent and 1 malformed"):
        repository.id_lookup(spark, tables, strict=True)


def test_upsert_touches_only_source_and_destination_partitions(spark, tables, output):
    index = StoredIndex(spark, str(output))
    index.start(read_table(spark, tables, "image_catalog"))
    cell_by_id = dict(to_sorted_tuples(index.objects(), "object_id", "partition_cell"))
    changes_df = read_table(spark, tables, "catalog_changes")
    assert set(index.merge(changes_df)) == {cell_by_id[1], cell_by_id[2]}
    assert dict(
        to_sorted_tuples(index.objects(), "object_id", "partition_cell")
    ) == cell_by_id | {1: cell_by_id[2]}
    late_delete_df = make_dataframe(
        spark,
        [(9, 1, "delete", None, None, None, at(-1), at(9))],
        TABLE_SCHEMAS["catalog_changes"],
    )
    corrupt_files(output / "cells")
    assert index.merge(changes_df.union(late_delete_df)) == []
    assert index.merge(
        late_delete_df.withColumn("object_id", late_delete_df.object_id + 2)
    ) == [cell_by_id[3]]


def test_interrupted_upsert_is_completed_before_applying_new_changes(
    spark, tables, output, monkeypatch
):
    def upsert_position(change_id, ra):
        change = (change_id, 1, "upsert", ra, 0.0, 1.0, at(change_id), at(0))
        index.merge(make_dataframe(spark, [change], TABLE_SCHEMAS["catalog_changes"]))

    def fail_on_ids_write(store, *args, original_add=BatchFolders.add):
        if store.root.endswith("ids"):
            raise InterruptedError
        original_add(store, *args)

    index = StoredIndex(spark, str(output))
    index.start(read_table(spark, tables, "image_catalog"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchFolders, "add", fail_on_ids_write)
        upsert_position(1, 130.0)
    upsert_position(2, 170.0)
    assert to_sorted_tuples(index.objects(), "object_id", "ra") == [
        (1, 170),
        (2, 50),
        (3, 90),
    ]


def test_successive_upserts_write_only_affected_partitions(spark, tables, output):
    index = StoredIndex(spark, str(output))
    index.start(read_table(spark, tables, "image_catalog"))
    objects = to_sorted_tuples(index.objects(), "object_id", "ra", "partition_cell")
    for batch_id in range(1, 21):
        object_id, ra, cell = objects[batch_id % 7 == 0]
        change = (
            batch_id,
            object_id,
            "upsert",
            ra,
            0.0,
            float(batch_id),
            at(batch_id),
            at(0),
        )
        mtimes_before = snapshot_mtimes(output)
        index.merge(make_dataframe(spark, [change], TABLE_SCHEMAS["catalog_changes"]))
        assert mtimes_before.items() < snapshot_mtimes(output).items()
        assert [path.name for path in output.glob(f"cells/batch={batch_id}/*=*")] == [
            f"partition_cell={cell}"
        ]
    assert to_sorted_tuples(index.objects(), "object_id", "change_id") == [
        (1, 20),
        (2, 14),
        (3, None),
    ]


def test_crossmatch_refresh_is_idempotent(spark, tables, output):
    for _ in range(2):
        history_df = updates.crossmatch_refresh(spark, tables, str(output))
        assert to_sorted_tuples(history_df, "spec_row_id", "status") == [
            (1, "removed"),
            (2, "replaced"),
            (3, "kept"),
        ]
        assert BatchFolders(spark, f"{output}/pairs").numbers() == [0, 1]


def test_cli_runs_job_with_settings(spark, tables, output):
    main(
        [
            "crossmatch_report",
            tables,
            "right=ir",
            "radius_arcsec=2.5",
            "--save",
            str(output),
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(str(output)), "n_ir", "n_final") == [
        (2, 1)
    ]
    with pytest.raises(SystemExit):
        main(["crossmatch_report", tables, "radius=2"])
