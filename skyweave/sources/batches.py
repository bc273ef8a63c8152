"""Append-only batch storage in plain Parquet directories named ``batch=<n>``.

Each batch is committed by a single rename and is then immutable, so Parquet readers see only complete batches and an
interrupted write leaves earlier ones intact. Concurrent writers are not supported. There is no automatic compaction
or cleanup; run :func:`compact` as a separate job when too many small files accumulate.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyweave.operators.joins import first_per_key
from skyweave.sources import datasets, files
from skyweave.sources.writing import SMALL_PAGE_OPTIONS, write_folders


@dataclass(frozen=True)
class BatchFolders:
    """Append-only batches under ``root``, optionally partitioned by the integer or date column ``partition``.

    If ``keys`` is set, a row supersedes rows with the same keys in earlier batches. If ``sort_by`` is set, each batch
    is sorted by those columns and written in small Parquet pages, so filters on them can skip most of the data.
    """

    spark: SparkSession
    root: str
    partition: str | None = None
    keys: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.children(self.spark, self.root)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def has(self, batch: int) -> bool:
        """Return whether ``batch`` is committed. Commits are ordered, and a compacted batch covers all earlier IDs."""
        return any(batch_id >= batch for batch_id in self.numbers())

    def add(
        self,
        df: DataFrame,
        batch: int | None = None,
        arranged: bool = False,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write ``df`` as the given batch, or as the next one by default. Replaying a committed batch is a no-op.

        The sidecar tables in ``beside`` are committed atomically with the batch, in hidden subdirectories.
        """
        if batch is None:
            batch = max(self.numbers(), default=-1) + 1
        elif self.has(batch):
            return
        beside = beside or {}
        partition_cols = [self.partition] if self.partition else []
        layout = {
            "partition": self.partition,
            "keys": self.keys,
            "sort_by": self.sort_by,
        }
        with datasets.staged(self.spark, self.path(batch)) as staging_dir:
            write_folders(
                df,
                staging_dir,
                partition_cols,
                self.sort_by,
                arranged,
                **(SMALL_PAGE_OPTIONS if self.sort_by else {}),
            )
            for name, sidecar_df in beside.items():
                write_folders(sidecar_df, f"{staging_dir}/_beside/{name}")
            datasets.write_info(
                df, staging_dir, {"layout": layout, "beside": list(beside)}
            )

    def add_unseen(self, df: DataFrame) -> None:
        """Deduplicate by key and append rows with new keys. An empty batch is written only to initialize the store."""
        df = df.dropDuplicates(list(self.keys))
        if not self.numbers():
            self.add(df)
        elif not (
            new_df := df.join(self.log(), list(self.keys), "left_anti")
        ).isEmpty():
            self.add(new_df.select(*df.columns))

    def log(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Return all stored rows with their ``batch`` ID. If ``partitions`` is set, only those are listed and read."""
        if not (batch_ids := self.numbers()):
            raise FileNotFoundError(f"nothing has been written to {self.root} yet")
        schema = datasets.read_stored_schema(self.spark, self.path(batch_ids[-1])).add(
            "batch", "long"
        )
        if partitions is None:
            pattern = f"batch=*/{self.partition}=*" if self.partition else "batch=*"
        else:
            pattern = f"batch=*/{self.partition}={{{','.join(map(str, partitions))}}}"
        has_matches = files.glob_exists(self.spark, f"{self.root}/{pattern}")
        return datasets.read_partition_folders(
            self.spark, self.root, schema, [pattern] if has_matches else []
        )

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Return the current snapshot, optionally limited to ``partitions``."""
        return self.latest(self.log(partitions))

    def latest(self, log_df: DataFrame) -> DataFrame:
        """Return the latest row per key from a subset of :meth:`log`, or all its rows if no keys are set."""
        return (
            first_per_key(log_df, self.keys, "batch DESC") if self.keys else log_df
        ).drop("batch")

    def read_beside(self, name: str) -> DataFrame:
        """Read the sidecar table ``name`` across all batches."""
        return self.spark.read.parquet(f"{self.root}/batch=*/_beside/{name}")

    def path(self, batch: int) -> str:
        """Return the directory of a batch."""
        return f"{self.root}/batch={batch}"


def compact(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Compact the current snapshot of ``root`` into a single batch in the new directory ``target``.

    The source is not modified. Replace it with the compacted copy while its job is stopped; the job then resumes
    from the copy. Returns the compacted rows.
    """
    if files.exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    source = BatchFolders(spark, root)
    if not (batch_ids := source.numbers()):
        raise FileNotFoundError(f"there is no batch in {root}")
    metadata = datasets.read_metadata(spark, source.path(batch_ids[-1]))
    source = replace(source, **metadata["layout"])
    target_store = replace(source, root=target)
    snapshot_df = (
        source.read()
        if source.partition or source.sort_by
        else source.read().hint("rebalance")
    )
    target_store.add(
        snapshot_df,
        batch_ids[-1],
        beside={name: source.read_beside(name) for name in metadata["beside"]},
    )
    return target_store.read()
