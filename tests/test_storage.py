"""Tests for dataset publishing, batch storage, scratch space and index-based reads."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from skyweave import StoredSurvey, compact, open_dataset, publish
from skyweave.session import setting
from skyweave.sources.batches import BatchFolders
from skyweave.sources.datasets import read_metadata
from skyweave.sources.layout import check_index_schema
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize, scratch_scope, get_shared_root
from tests.sky import make_dataframe, to_sorted_tuples
from tests.tables import corrupt_files

SURVEY_SCHEMA = "row_id bigint, object_id string, ra double, decl double, healpix bigint, object_group_id int"


def numbers(spark, *values):
    return make_dataframe(
        spark, [(value, value // 10) for value in values], "value int, tens bigint"
    )


def write_three_partition_survey(spark, root):
    rows = [
        (1, "a", 1.0, 0.0, 7, 1),
        (2, "b", 2.0, 0.0, 7, 12),
        (3, "c", 3.0, 0.0, -1, 1),
    ]
    return StoredSurvey.write(make_dataframe(spark, rows, SURVEY_SCHEMA), str(root))


def test_publish_is_idempotent_and_preserves_schema_and_metadata(spark, tmp_path):
    df = make_dataframe(spark, [("007", 1)], "code string, value int")
    path = str(tmp_path / "data")
    for _ in range(2):
        publish(df, path, partition_by=["code"], info={"license": "“free”"})
    assert to_sorted_tuples(open_dataset(spark, path)) == [("007", 1)]
    assert read_metadata(spark, path)["license"] == "“free”"


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        publish(numbers(spark, 1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep me"


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id"),
            str(tmp_path / "data"),
        )
    assert not (tmp_path / "data").exists()


@pytest.mark.parametrize(
    ("passing", "kept", "rejected"),
    [(0, [(1,), (2,)], [(1,)]), (9, [], [(0,), (0,), (1,)])],
)
def test_publishes_valid_rows_and_quarantines_rejected_rows(
    spark, tmp_path, passing, kept, rejected
):
    df = numbers(spark, 1, 2, 11).selectExpr("*", "value AS folder")
    for _ in range(2):
        valid_df = JobOutput(spark, str(tmp_path), "job").sift(
            df, "tens", passing, partition_by=["folder"]
        )
        assert (
            valid_df.columns == ["value", "folder"]
            and to_sorted_tuples(valid_df, "folder") == kept
        )
    assert (
        to_sorted_tuples(open_dataset(spark, f"{tmp_path}/quarantine"), "tens")
        == rejected
    )


def test_output_directory_cannot_be_reused_with_different_settings_or_inputs(
    spark, tmp_path
):
    input_path = tmp_path / "input"
    output_dir = str(tmp_path / "output")
    input_path.write_text("first")
    for _ in range(2):
        JobOutput(spark, output_dir, "job", [str(input_path)], surveys=("a", "b"))
    with pytest.raises(FileExistsError, match="settings"):
        JobOutput(spark, output_dir, "job", [str(input_path)], surveys=("a", "c"))
    input_path.write_text("replaced")
    with pytest.raises(FileExistsError, match="inputs"):
        JobOutput(spark, output_dir, "job", [str(input_path)], surveys=("a", "b"))


def test_batch_store_writes_partitioned_parquet_and_ignores_replays(spark, tmp_path):
    store = BatchFolders(spark, str(tmp_path), "tens")
    store.add(numbers(spark, 1, 11, 21))
    store.add(numbers(spark, 2, 12))
    store.add(numbers(spark, 99), batch=1)
    assert to_sorted_tuples(spark.read.parquet(store.root), "batch", "value") == [
        (0, 1),
        (0, 11),
        (0, 21),
        (1, 2),
        (1, 12),
    ]
    assert (
        to_sorted_tuples(store.read([1, 5]), "value") == [(11,), (12,)]
        and len(store.read([1, 5]).inputFiles()) == 2
    )
    assert store.read([5]).isEmpty() and store.read([]).isEmpty()


def test_compaction_copies_latest_rows_and_continues_batch_numbering(spark, tmp_path):
    store = BatchFolders(spark, f"{tmp_path}/table", "tens", keys=["tens"])
    for values in ((1, 11), (2,), (3, 21)):
        store.add(numbers(spark, *values), beside={"notes": numbers(spark, values[0])})
    paths_before = sorted((tmp_path / "table").rglob("*"))
    assert (
        to_sorted_tuples(compact(spark, store.root, f"{tmp_path}/copy"))
        == to_sorted_tuples(store.read())
        == [(3, 0), (11, 1), (21, 2)]
    )
    assert sorted((tmp_path / "table").rglob("*")) == paths_before

    compacted_store = BatchFolders(spark, f"{tmp_path}/copy", "tens", keys=["tens"])
    compacted_store.add(numbers(spark, 99), batch=1)
    compacted_store.add(numbers(spark, 4))
    assert compacted_store.numbers() == [2, 3] and to_sorted_tuples(
        compacted_store.read(), "value"
    ) == [(4,), (11,), (21,)]
    assert compacted_store.read_beside("notes").count() == 3
    with pytest.raises(FileExistsError):
        compact(spark, store.root, compacted_store.root)


def test_quarantine_deduplicates_within_and_across_batches(spark, tmp_path):
    quarantine = BatchFolders(spark, str(tmp_path), keys=["value"])
    for values in ((1, 1), (1, 2), (2,)):
        quarantine.add_unseen(numbers(spark, *values))
    assert to_sorted_tuples(quarantine.log(), "value") == [
        (1,),
        (2,),
    ] and quarantine.numbers() == [0, 1]


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(numbers(spark, 1))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(outer_scope_df).inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(urlparse(get_shared_root(spark)).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 1


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(get_shared_root(local_session)).is_dir()
    assert get_shared_root(local_session) == checkpoint_dirs[1]


def test_setting_is_restored_when_last_context_exits(spark):
    key = "spark.sql.shuffle.partitions"
    with setting(spark, key, "3"):
        with setting(spark, key, "3"):
            pass
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == "8"


def test_large_partition_list_prunes_without_listing_unrequested_cells(spark, tmp_path):
    rows = [
        (1, "a", 1.0, 0.0, 7, 1),
        (2, "b", 2.0, 0.0, 7, 12),
        (3, "c", 3.0, 0.0, -1, 1),
        (4, "d", 4.0, 0.0, -8, 1),
    ]
    survey = StoredSurvey.write(
        make_dataframe(spark, rows, SURVEY_SCHEMA), str(tmp_path / "survey")
    )
    corrupt_files(tmp_path / "survey/healpix=7/object_group_id=12")
    corrupt_files(tmp_path / "survey/healpix=-8")
    partitions_df = spark.range(60_000).selectExpr(
        "int(id div 20 - 1) healpix", "smallint(id % 20 * 2 + 1) object_group_id"
    )
    result_df = survey.read(partitions_df.union(partitions_df))
    assert to_sorted_tuples(result_df) == [rows[0], rows[2]]
    assert not [path for path in result_df.inputFiles() if "healpix=-8" in path]
    assert survey.partitions.count() == 4


def test_index_schema_check_reports_wrong_types_and_missing_columns(spark):
    with pytest.raises(ValueError, match="object_id is bigint.*decl is missing"):
        check_index_schema(
            make_dataframe(
                spark,
                [],
                "object_id bigint, ra float, healpix int, object_group_id smallint",
            )
        )
