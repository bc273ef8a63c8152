"""Check exact job results against hand-computed values and verify the files each job writes."""

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from skyweave.jobs import all_jobs
from tests.small_sky import EDGE_TABLES, TABLES
from tests.tables import write_tables

JOBS = all_jobs()
EXPECTED_OUTPUTS = {
    "cell_margins/margins/margin_cell=1343": ("row_id ra", [(1, 90), (2, 90)]),
    "crossmatch_catalog/pairs/healpix=1472": ("spec_row_id", [(1,), (2,)]),
    "foreign_survey_load/merged/healpix=1472": (
        "spec_place object_id z",
        [(0, "11", 0.12), (1, "11", 0.15)],
    ),
    "images_ingest/quarantine": ("row_id reason", [(3, "too_few_bands")]),
    "index_build/quarantine": ("row_id reason", [(6, "unusable_position")]),
    "layout_regroup/ir/_index": (
        "object_id object_group_id",
        [("a", 0), ("b", 0), ("c", 0)],
    ),
    "standard_index_load/stale": (
        "survey object_id healpix object_group_id",
        [("ir", "b", 1728, 0)],
    ),
    "stream_index_upsert/quarantine": (
        "change_id reason",
        [(4, "unknown_change_type")],
    ),
    "stream_match/quarantine": ("detection_id reason", [(6, "unusable_position")]),
    "stream_matched_load/quarantine": ("row_id reason", [(4, "several_catalog_rows")]),
    "survey_append/quarantine": ("row_id reason", [(4, "several_catalog_rows")]),
}


class JobRunner:
    """Run each job once per test dataset in a thread pool, giving jobs that write output their own directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.pool = ThreadPoolExecutor(5)
        self.started = {}
        datasets = {"plain": TABLES, "edges": EDGE_TABLES}
        self.tables = {
            name: write_tables(root / name, **rows_by_table)
            for name, rows_by_table in datasets.items()
        }

    def run(self, sky, name):
        writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
        return JOBS[name](
            self.spark,
            self.tables[sky],
            *[f"{self.root}/{sky}-output/{name}"] * writes_output,
        ).toArrow()

    def start(self, sky, name):
        if (sky, name) not in self.started:
            self.started[sky, name] = self.pool.submit(self.run, sky, name)
        return self.started[sky, name]

    def output(self, path):
        self.start("plain", path.split("/")[0]).result()
        return self.root / "plain-output" / path


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    runner = JobRunner(spark, tmp_path_factory.mktemp("small-sky"))
    for item in request.session.items:
        if item.originalname == "test_result":
            runner.start(**item.callspec.params)
    yield runner
    runner.pool.shutdown(cancel_futures=True)


def test_datasets_include_metadata(runs):
    assert (
        json.loads(runs.output("images_ingest/dataset/_info.json").read_text())[
            "citation"
        ]
        == "Cite us"
    )
    description = json.loads(
        runs.output("merged_dataset/match/merged/_info.json").read_text()
    )["description"]
    assert "spec" in description and "image" in description


def test_merged_dataset_and_target_records_contain_full_payloads(runs):
    planes = [[[1.0, 2.0], [3.0, 4.0]]] * 5
    for row in (
        ds.dataset(runs.output("merged_dataset/match/merged/healpix=1472"))
        .to_table()
        .to_pylist()
    ):
        assert (row["spectrum_lambda"], row["spectrum_mask"]) == (
            [[4000.0], [5500.0]],
            [[False], [False]],
        )
        assert row["image_array"] == row["image_ivar"] == planes
    first, _, last = (
        ds.dataset(runs.output("target_records/dataset"))
        .to_table()
        .sort_by("target_id")
        .to_pylist()
    )
    assert (
        first["spec"]["spectrum_flux"],
        first["image"]["image_array"],
        first["image"]["ra"],
    ) == ([1, 4], planes, 90)
    assert last["spec"] is last["image"] is last["ir"] is None


def test_catalog_is_sorted_by_object_id_on_disk(runs):
    paths = sorted(runs.output("sorted_unique_catalog/catalog").glob("*.parquet"))
    assert [
        object_id
        for path in paths
        for object_id in pq.read_table(path)["object_id"].to_pylist()
    ] == ["1", "2", "3", "4"]
