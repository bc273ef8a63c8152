"""Surveys partitioned by HEALPix cell and object group, with a lightweight sidecar index.

::

    survey/_index/*.parquet                         object_id, ra, decl, healpix, object_group_id
    survey/_partitions/*.parquet                    healpix, object_group_id, n_rows
    survey/healpix=1175/object_group_id=0/*.parquet the full rows

Spark ignores directories that start with an underscore, so reading the survey root returns only data rows.
"""

from collections.abc import Mapping
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from skyweave.session import run_concurrently
from skyweave.sources import datasets, files
from skyweave.sources.pruning import read_partitions
from skyweave.sources.writing import write_folders

PARTITION = ["healpix", "object_group_id"]
INDEX_FOLDER = "_index"
PARTITIONS_FOLDER = "_partitions"
GROUP_SIZE = 10_000
# Composite key that joins an index entry to its data row.
RECORD_KEY = ["object_id", *PARTITION]

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Required index columns and the types accepted for each.
INDEX_COLUMNS = {
    "object_id": ("string",),
    "ra": ("float", "double"),
    "decl": ("float", "double"),
    "healpix": _INTEGER_TYPES,
    "object_group_id": _INTEGER_TYPES,
}
# Store coordinates as doubles, since 32-bit floats would add rounding errors of up to 0.06 arcsec.
_INDEX_ENTRY_EXPRS = (
    "string(object_id) AS object_id",
    "double(ra) AS ra",
    "double(decl) AS decl",
    "bigint(healpix) AS healpix",
    "int(object_group_id) AS object_group_id",
)


def check_index_schema(index: DataFrame) -> DataFrame:
    """Return the index unchanged, or raise ``ValueError`` listing each missing column or type mismatch."""
    actual_types = dict(index.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {' or '.join(accepted_types)}"
        for name, accepted_types in INDEX_COLUMNS.items()
        if actual_types.get(name) not in accepted_types
    ]
    if errors:
        raise ValueError(f"invalid index: {'; '.join(errors)}")
    return index


def build_index_entries(rows: DataFrame) -> DataFrame:
    """Build one index entry per row, including its ``row_id``."""
    return rows.selectExpr(*_INDEX_ENTRY_EXPRS, "row_id")


class StoredSurvey:
    """A survey stored as partitioned data plus an index used to locate rows before reading them."""

    def __init__(
        self, spark: SparkSession, root: str, index_folder: str = INDEX_FOLDER
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.index_folder = index_folder

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        root: str,
        index: DataFrame | None = None,
        info: Mapping[str, Any] | None = None,
        index_folder: str = INDEX_FOLDER,
        arranged: bool = False,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> "StoredSurvey":
        """Write rows that contain the partition columns, building an index from them if none is given.

        The data, index and any sidecar tables in ``beside`` are published atomically.
        Skip the write if the survey already exists.
        """
        spark = rows.sparkSession
        if not datasets.is_published(spark, root):
            index_df = (
                build_index_entries(rows)
                if index is None
                else check_index_schema(index)
            )
            beside = {
                index_folder: index_df,
                PARTITIONS_FOLDER: _count_rows_by_partition(rows),
                **(beside or {}),
            }
            with datasets.staged(spark, root) as staging_path:
                run_concurrently(
                    spark,
                    lambda: write_folders(
                        rows, staging_path, PARTITION, arranged=arranged
                    ),
                    *(
                        partial(write_folders, df, f"{staging_path}-{name}")
                        for name, df in beside.items()
                    ),
                )
                for name in beside:
                    files.rename_new(
                        spark, f"{staging_path}-{name}", f"{staging_path}/{name}"
                    )
                datasets.write_info(rows, staging_path, info)
        return cls(spark, root, index_folder)

    @cached_property
    def index(self) -> DataFrame:
        """The survey's index, with its schema validated."""
        return check_index_schema(
            self.spark.read.parquet(f"{self.root}/{self.index_folder}")
        )

    @cached_property
    def schema(self) -> StructType:
        """The schema of the data rows."""
        return datasets.read_stored_schema(self.spark, self.root)

    @cached_property
    def partitions(self) -> DataFrame:
        """The non-empty partitions and their ``n_rows``, from the manifest written with the survey.

        Only surveys written by another tool require a directory listing and row count.
        """
        return self._noted_partitions or _count_rows_by_partition(self.read())

    def read(self, requested_df: DataFrame | None = None) -> DataFrame:
        """Read the partitions in ``requested_df``, or all partitions if it is omitted.

        Files in other partitions are never opened. Their directories are not listed either,
        unless a very large number of partitions is requested.
        """
        if requested_df is None:
            cell_folders = [
                name
                for name in files.children(self.spark, self.root)
                if name.startswith("healpix=")
            ]
            return datasets.read_partition_folders(
                self.spark, self.root, self.schema, cell_folders
            )
        return read_partitions(
            self.root,
            self.schema,
            requested_df.select(*PARTITION),
            self._noted_partitions,
        )

    def check_index(self) -> None:
        """Validate that the index has exactly one entry per data row, without reading payload columns."""
        signed_dfs = [
            df.selectExpr(*_INDEX_ENTRY_EXPRS, f"{sign} AS n")
            for df, sign in ((self.index, 1), (self.read(), -1))
        ]
        count_diff_df = (
            signed_dfs[0]
            .union(signed_dfs[1])
            .groupBy(*INDEX_COLUMNS)
            .agg(F.sum("n").alias("n"))
        )
        if mismatch := count_diff_df.filter("n <> 0").first():
            raise RuntimeError(
                f"the index and the data of {self.root} disagree on object {mismatch.object_id!r}"
            )

    @cached_property
    def _noted_partitions(self) -> DataFrame | None:
        path = f"{self.root}/{PARTITIONS_FOLDER}"
        return self.spark.read.parquet(path) if files.exists(self.spark, path) else None


def _count_rows_by_partition(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PARTITION).agg(expr("count(*) AS n_rows"))
