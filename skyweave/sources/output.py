"""The output directory for a job run's datasets, quarantined rows and reports."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyweave.sources import datasets, files
from skyweave.sources.scratch import new_shared_path

RUN_FILE = "_run.json"

log = logging.getLogger(__name__)


class JobOutput:
    """A job's output directory, tied to the inputs and settings of its first run.

    Rerunning a job in the same directory keeps completed outputs and writes the missing ones. A rerun
    with different settings or changed inputs is rejected, since it would mix results. If ``folder``
    is not given, the run uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        job: str,
        inputs: Sequence[str] = (),
        **settings: Any,
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = folder.rstrip("/") if folder else new_shared_path(spark, job)
        if folder:
            signatures = {
                path: files.get_path_signature(spark, path) for path in inputs
            }
            self._claim({"job": job, "inputs": signatures, "settings": settings})
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of a dataset or file in this run's output directory."""
        return f"{self.folder}/{name}"

    def publish(self, name: str, rows: DataFrame, **layout: Any) -> DataFrame:
        """Publish a dataset for this run; see :func:`skyweave.sources.datasets.publish`."""
        return datasets.publish(rows, self.path(name), **layout)

    def stage(
        self, name: str, build_fn: Callable[[], DataFrame], **layout: Any
    ) -> DataFrame:
        """Like :meth:`publish`, but skip building the query plan if the dataset is already published."""
        if datasets.is_published(self.spark, self.path(name)):
            return datasets.open_dataset(self.spark, self.path(name))
        return self.publish(name, build_fn(), **layout)

    def quarantine(self, rows: DataFrame, name: str = "quarantine") -> DataFrame:
        """Quarantine rows that cannot be processed, rebalancing to avoid small files."""
        return self.publish(name, rows.hint("rebalance"))

    def sift(
        self, rows: DataFrame, status_col: str, valid_status: str | int, **layout: Any
    ) -> DataFrame:
        """Publish valid rows as ``dataset`` and the rest as ``quarantine`` in a single pass."""
        return datasets.publish_with_quarantine(
            rows,
            status_col,
            valid_status,
            self.path("dataset"),
            self.path("quarantine"),
            **layout,
        )

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log the run's metrics and save them to ``report.json``."""
        log.info("%s: %s", self.job, dict(metrics))
        self.save("report.json", dict(metrics))

    def save(self, name: str, content: Any) -> None:
        """Write a small JSON document, unless a previous attempt of this run already wrote it."""
        if not files.exists(self.spark, self.path(name)):
            with datasets.staged(self.spark, self.path(name)) as staging_path:
                files.write_json(self.spark, staging_path, content)

    def _claim(self, run_info: dict[str, Any]) -> None:
        self.save(RUN_FILE, run_info)
        stored_info = files.read_json(self.spark, self.path(RUN_FILE))
        changed_keys = [
            key
            for key, value in json.loads(json.dumps(run_info)).items()
            if stored_info[key] != value
        ]
        if changed_keys:
            raise FileExistsError(
                f"{self.folder} belongs to a run that differs in its {' and '.join(changed_keys)};"
                " choose another output folder"
            )
