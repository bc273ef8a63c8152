"""Tests for partition pruning and for skipping Parquet files, row groups and pages."""

import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from skyweave import StoredSurvey, load_config, nearest_in_cones
from skyweave.operators import neighbours, sieve
from skyweave.operators.changes import StoredIndex
from skyweave.operators.shelves import IdSortedStore
from skyweave.operators.sieve import prune_and_prefilter, prefilter_by_keys
from skyweave.plans import repository
from skyweave.sources import configs, pruning
from tests.plans import get_plan_metrics, get_query_plan
from tests.sky import ARCSEC, catalog, make_dataframe, to_sorted_tuples
from tests.tables import HIGHEST, LOWEST, spectrum, corrupt_files, write_tables

SURVEY_SCHEMA = "row_id bigint, object_id string, ra double, decl double, healpix bigint, object_group_id int"
ROWS = [
    (1, "a", 1.0, 0.0, 7, 1),
    (2, "b", 2.0, 0.0, 7, 2),
    (3, "c", 3.0, 0.0, 8, 1),
    (4, "d", 4.0, 0.0, 8, 2),
]
PROGRAMMES = ("distant", "legacy", "stellar1", "stellar2")


@pytest.fixture
def spectra_in_row_groups(tmp_path):
    """Write 100 spectra for each of four source files in row groups of ten, plus two configs and one ID request."""
    paths = [f"spec/{programme}/healpix=1/a.hdf5" for programme in PROGRAMMES]
    tables = write_tables(
        tmp_path,
        spec_records=[
            spectrum(n, str(n), file_path=paths[n // 100]) for n in range(400)
        ],
        survey_configs=[
            (1, "spec", "legacy", "train", "spec/legacy/healpix=*/*.hdf5", True),
            *(
                (2 + n, "spec", "stars", "train", f"spec/stellar{n}/*/*", False)
                for n in (1, 2)
            ),
        ],
        id_requests=[(1, "spec", paths[1], ["105", "196", "107", "5"])],
    )
    records_path = f"{tables}/spec_records.parquet"
    pq.write_table(pq.read_table(records_path), records_path, row_group_size=10)
    return tables


def corrupt_off_diagonal_partitions(root):
    corrupt_files(root / "healpix=7/object_group_id=2")
    corrupt_files(root / "healpix=8/object_group_id=1")


def test_read_lists_only_requested_groups_within_a_cell(spark, tmp_path):
    survey = StoredSurvey.write(
        make_dataframe(spark, ROWS, SURVEY_SCHEMA), f"{tmp_path}/survey"
    )
    (input_file,) = survey.read(
        make_dataframe(
            spark, [(7, 2), (7, 3), (None, 1)], "healpix int, object_group_id int"
        )
    ).inputFiles()
    assert "healpix=7/object_group_id=2" in input_file


@pytest.mark.parametrize("writer", ["ours", "ours, too many to name", "another tool"])
def test_million_requested_partitions_prune_exactly_with_small_plan(
    spark, tmp_path, monkeypatch, writer
):
    df = make_dataframe(spark, ROWS, SURVEY_SCHEMA)
    root = tmp_path / "survey"
    if writer == "another tool":
        df.write.partitionBy("healpix", "object_group_id").parquet(str(root))
    else:
        StoredSurvey.write(df, str(root))
    if writer == "ours, too many to name":
        monkeypatch.setattr(pruning, "MAX_NAMED_FOLDERS", 1)
        monkeypatch.setattr(pruning, "MAX_FILTER_VALUES", 1)
    corrupt_off_diagonal_partitions(root)
    partitions_df = spark.range(1_000_000).selectExpr(
        "id div 500 AS healpix", "id % 500 * 2 + healpix % 2 AS object_group_id"
    )
    start_time = time.monotonic()
    result_df = StoredSurvey(spark, str(root)).read(partitions_df)
    assert to_sorted_tuples(result_df) == [ROWS[0], ROWS[3]]
    assert (
        time.monotonic() - start_time < 40 and len(get_query_plan(result_df)) < 20_000
    )
    assert ("dynamicpruning" in get_query_plan(result_df)) == (writer != "ours")


def test_skips_files_and_row_groups_without_matching_keys(spark, tmp_path):
    table = (
        spark.range(400).selectExpr("id AS row_id", "array(id) AS payload").toArrow()
    )
    for file_index in range(4):
        pq.write_table(
            table.slice(100 * file_index, 100),
            tmp_path / f"{file_index} %+.parquet",
            row_group_size=10,
        )
    result_df = prune_and_prefilter(
        spark.read.parquet(str(tmp_path)),
        make_dataframe(spark, [(3,), (95,), (None,), (317,)], "row_id bigint"),
    )
    assert sorted(row.payload for row in result_df.collect()) == [[3], [95], [317]]
    assert [
        get_plan_metrics(result_df, "Scan", metric, "payload")
        for metric in ("numFiles", "numOutputRows")
    ] == [[2], [30]]


def test_id_lookup_scans_only_row_groups_with_requested_records(
    spark, spectra_in_row_groups, monkeypatch
):
    scanned_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_with_scan_metrics(writer, *args, **kwargs):
        writer._df.collect()
        scanned_row_counts.extend(
            get_plan_metrics(writer._df, "Scan", "numOutputRows", "spectrum_flux")
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_scan_metrics)
    assert to_sorted_tuples(
        repository.id_lookup(spark, spectra_in_row_groups), "row_id"
    ) == [(105,), (107,), (196,)]
    assert scanned_row_counts == [20]


def test_load_config_scans_only_configured_programmes(
    spark, spectra_in_row_groups, monkeypatch
):
    monkeypatch.setattr(configs, "MAX_PUSHED_STARTS", 1)
    for config, prefix, n_rows in (
        ("legacy", "spec/legacy/healpix=", 100),
        ("stars", "spec/stellar", 200),
    ):
        df = load_config(spark, spectra_in_row_groups, "spec", config)
        assert re.search(
            rf"PushedFilters: .*StringStartsWith\(file_path,{prefix}\)",
            get_query_plan(df),
        )
        assert (
            [len(df.collect())]
            == get_plan_metrics(df, "Scan", "numOutputRows", "spectrum_flux")
            == [n_rows]
        )


def test_small_batch_scans_small_fraction_of_index_and_catalog(spark, tmp_path):
    objects_df = spark.range(200_000).selectExpr(
        "id row_id", "id * 977 object_id", "1D ra", "1D decl", "1F i_cmodel_mag"
    )
    batch_df = objects_df.filter("row_id % 40000 = 123")
    index = StoredIndex(spark, f"{tmp_path}/index")
    index.start(objects_df)
    objects_df, string_ids_df = (
        df.selectExpr("string(object_id) AS object_id") for df in (objects_df, batch_df)
    )
    for result_df in (
        index.whereabouts(batch_df),
        IdSortedStore(f"{tmp_path}/catalog", objects_df).for_ids(string_ids_df),
    ):
        assert len(result_df.collect()) == 5
        assert (
            0
            < sum(get_plan_metrics(result_df, "Scan", "numOutputRows", "object_id"))
            <= 5000
        )


def test_prefilter_scales_with_key_count_and_has_few_false_positives_over_wide_range(
    spark,
):
    df = spark.range(1_000_000).selectExpr(
        "(id - 500000) * 1099511627777 AS row_id", "id % 4 = 0 AS wanted"
    )
    filtered_df = prefilter_by_keys(df, df.filter("wanted").select("row_id"))
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(wanted)", "count_if(NOT wanted)"
    ).first()
    assert n_true_positives == 250_000 and n_false_positives < 0.01 * 750_000
    assert "Broadcast" not in get_query_plan(
        filtered_df
    ) and "% 62500" in get_query_plan(filtered_df)


@pytest.mark.parametrize(
    "key", ["(id - 500000) * 1099511627777", "format_string('é-%07d', id)"]
)
def test_skips_row_groups_when_keys_exceed_list_limit(spark, tmp_path, key):
    df = spark.range(1_000_000).selectExpr(f"{key} AS key", "id AS payload")
    pq.write_table(df.toArrow(), tmp_path / "rows.parquet", row_group_size=10_000)
    expected_df = df.filter("payload % 250000 < 20000")
    result_df = prefilter_by_keys(
        spark.read.parquet(str(tmp_path)), expected_df.select("key")
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())
    assert get_plan_metrics(result_df, "Scan", "numOutputRows", "payload") == [80_000]


@pytest.mark.parametrize(
    "max_words, max_listed", [(sieve.MAX_WORDS, 1000), (1, 1000), (sieve.MAX_WORDS, 1)]
)
def test_prefilter_has_no_false_negatives_for_boundary_keys_or_when_saturated(
    spark, monkeypatch, max_words, max_listed
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    monkeypatch.setattr(sieve, "_MAX_LISTED_KEYS", max_listed)
    # These synthetic strings cover edge cases in SQL escaping and bytewise ordering.
    string_keys = ["", "'", "\\", "a\0", "a", "￮", "\U0001f52d", "x" * 200, "x" * 201]
    for values, data_type in (
        ([LOWEST, HIGHEST, *range(0, 600, 3)], "bigint"),
        (string_keys, "string"),
    ):
        keys_df = make_dataframe(spark, zip(values), f"key {data_type}")
        assert (
            prefilter_by_keys(keys_df, keys_df).count() == len(values)
            and prefilter_by_keys(keys_df, keys_df.limit(0)).isEmpty()
        )


def test_builds_bounding_boxes_only_near_wide_cones_without_close_match(
    spark, monkeypatch
):
    indexed_counts = []
    original_box_levels = neighbours.BoxLevels
    monkeypatch.setattr(
        neighbours,
        "BoxLevels",
        lambda points_df: indexed_counts.append(points_df.count())
        or original_box_levels(points_df),
    )
    catalog_df = catalog(
        spark, [(10.0, 0.5 * ARCSEC), (20.0, 30 * ARCSEC), (200.0, 0.0)]
    )
    cones = [
        (1, 10.0, 0.0, None),
        (2, 20.0, 0.0, 1.0),
        (3, 10.0, 0.0, 1e6),
        (4, 20.0, 0.0, 31.0),
        (5, 20.0, 0.0, 29.0),
    ]
    for n_cones, expected, expected_counts in (
        (3, [(1, 0), (3, 0)], []),
        (5, [(1, 0), (3, 0), (4, 1)], [1]),
    ):
        cones_df = make_dataframe(
            spark,
            cones[:n_cones],
            "row_id bigint, ra double, decl double, radius_arcsec double",
        )
        assert (
            to_sorted_tuples(
                nearest_in_cones(cones_df, catalog_df), "left_row_id", "right_row_id"
            )
            == expected
            and indexed_counts == expected_counts
        )
