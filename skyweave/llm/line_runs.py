"""Document frequencies of lines, stored as sorted runs of line hashes with tiered compaction.

A run is a folder with one sorted file per hash bucket. All runs share the same bucketing, so Spark can join a batch
to a run, or merge runs, without a shuffle. Each batch is anti-joined against the hashes that are already common in
any single run, and the counts of its remaining lines are written as a level 0 run. When a level is full, its runs
are compacted into one run at the next level. Both the number of runs joined per batch and the number of times a hash
is rewritten are therefore logarithmic.

A run's name encodes its batch range, and the run is committed with a single rename. There is no separate metadata to
keep in sync, so a batch can be retried after a failure at any point. Runs superseded by compaction stay on disk until
their owner deletes them.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from skyweave.sources import datasets, files
from skyweave.sources.buckets import BucketSpec
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize

# Columns holding the two halves of a line's 128-bit hash.
HASH = ["high", "low"]

_COLUMNS = "high bigint, low bigint, n_documents bigint"
_RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)")


class Run(NamedTuple):
    """A sorted run holding the counts for batches ``first`` through ``last``."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        """The run's folder name."""
        return f"level-{self.level}-batches-{self.first}-{self.last}"


class LineRuns:
    """A store of sorted runs in ``folder``. A line is *common* if it occurs in at least ``min_documents`` documents.

    Choose ``n_buckets`` for the eventual corpus size. A folder cannot be reopened with different settings, and
    supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        n_buckets: int,
        runs_per_level: int = 4,
    ) -> None:
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "a common line needs at least 1 document, and a level room for at least 2 runs"
            )
        settings = {
            "min_documents": min_documents,
            "n_buckets": n_buckets,
            "runs_per_level": runs_per_level,
        }
        self._output = JobOutput(spark, folder, "line_runs", **settings)
        self._buckets = BucketSpec(HASH, n_buckets)
        self._is_common = col("n_documents") >= min_documents
        self._runs_per_level = runs_per_level

    def runs(self) -> list[Run]:
        """List the active runs (those not superseded by compaction), oldest first."""
        matches = map(
            _RUN_NAME.fullmatch, files.children(self._output.spark, self._output.folder)
        )
        stored_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch: int) -> None:
        """Ingest a batch of line hashes, where ``document`` identifies each line's document within the batch.

        Batch numbers must increase. A batch numbered at or below the latest one is treated as a replay and skipped.
        """
        self._compact()
        if all(run.last < batch for run in self.runs()):
            self._write(self.uncommon_counts(lines), Run(0, batch, batch))
            self._compact()

    def uncommon_counts(self, lines: DataFrame) -> DataFrame:
        """Compute ``n_documents`` per line hash, excluding hashes that are already common in any single run."""
        counts = self._buckets.arrange(
            lines.groupBy(*HASH).agg(count_distinct("document").alias("n_documents"))
        )
        for run in self.runs():
            counts = counts.join(
                self._read(run).filter(self._is_common).hint("merge"), HASH, "left_anti"
            )
        return counts

    def common(self) -> DataFrame:
        """Return a scratch table of the line hashes that are common across all batches combined."""
        return materialize(
            self._merged(self.runs()).filter(self._is_common).select(*HASH)
        )

    def _compact(self) -> None:
        """Compact full levels. Levels never increase from oldest to newest, so only the newest runs can fill one."""
        while (
            len(newest := self.runs()[-self._runs_per_level :]) == self._runs_per_level
        ):
            if newest[0].level != newest[-1].level:
                return
            self._write(
                self._merged(newest),
                Run(newest[0].level + 1, newest[0].first, newest[-1].last),
            )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        if not runs:
            return self._output.spark.range(0).selectExpr(
                "id AS high", "id AS low", "id AS n_documents"
            )
        return (
            self._read(*runs)
            .groupBy(*HASH)
            .agg(F.sum("n_documents").alias("n_documents"))
        )

    def _read(self, *runs: Run) -> DataFrame:
        """Read the runs in a single scan, with each task reading its bucket from every run."""
        path_glob = self._output.path(f"{{{','.join(run.name for run in runs)}}}")
        return self._buckets.read(self._output.spark, path_glob, _COLUMNS)

    def _write(self, counts: DataFrame, run: Run) -> None:
        with datasets.staged(
            self._output.spark, self._output.path(run.name)
        ) as staging_path:
            self._buckets.write(counts, staging_path)
