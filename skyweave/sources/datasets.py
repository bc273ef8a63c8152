"""Immutable Parquet datasets, published atomically.

A dataset is written to a hidden staging directory next to its destination and then renamed. A directory
at the final path is therefore complete, reruns can skip it, and nothing is ever overwritten.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from skyweave.session import setting
from skyweave.sources import files
from skyweave.sources.writing import write_folders

INFO_FILE = "_info.json"

log = logging.getLogger(__name__)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    staging_path = (
        f"{parent}{separator}_unfinished-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    )
    yield staging_path
    files.rename_new(spark, staging_path, path)


@contextmanager
def listing_in_one_wave(spark: SparkSession) -> Iterator[None]:
    """Run partition discovery with one task per core instead of Spark's default of one per directory."""
    parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        yield


def read_partition_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read the given partition directories under ``root``, or all data if ``folders`` is ``None``."""
    if folders is not None and not folders:
        return spark.createDataFrame([], schema).limit(0)
    paths = [root] if folders is None else [f"{root}/{folder}" for folder in folders]
    with listing_in_one_wave(spark):
        df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


def write_info(
    rows: DataFrame, path: str, info: Mapping[str, Any] | None = None
) -> None:
    """Write a dataset's schema and documentation to its metadata file."""
    metadata = {**(info or {}), "schema": rows.schema.jsonValue()}
    files.write_json(rows.sparkSession, f"{path}/{INFO_FILE}", metadata)


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a dataset's stored schema and documentation. Return an empty dict if another tool wrote it."""
    info_path = f"{path}/{INFO_FILE}"
    return files.read_json(spark, info_path) if files.exists(spark, info_path) else {}


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Read a dataset's stored schema, falling back to schema inference from its files."""
    schema_json = read_metadata(spark, path).get("schema")
    return (
        StructType.fromJson(schema_json)
        if schema_json
        else spark.read.parquet(path).schema
    )


def open_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset with the column order and partition column types it was published with."""
    return read_partition_folders(spark, path, read_stored_schema(spark, path))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a published dataset exists at ``path``. Raise if the path holds anything else."""
    if not files.exists(spark, path):
        return False
    if not files.exists(spark, f"{path}/{INFO_FILE}"):
        raise FileExistsError(f"{path} exists and is not a published dataset")
    log.info("%s is finished already", path)
    return True


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    info: Mapping[str, Any] | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Write a dataset unless it is already published, then read it back from ``path``."""
    spark = rows.sparkSession
    if is_published(spark, path):
        return open_dataset(spark, path)
    with staged(spark, path) as staging_path:
        write_folders(rows, staging_path, partition_by, sort_by, arranged)
        write_info(rows, staging_path, info)
    return read_partition_folders(spark, path, rows.schema)


def publish_with_quarantine(
    rows: DataFrame,
    status_col: str,
    valid_status: str | int,
    path: str,
    quarantine_path: str,
    partition_by: Sequence[str],
    info: Mapping[str, Any] | None = None,
    arranged: bool = False,
) -> DataFrame:
    """:func:`publish` rows whose ``status_col`` is ``valid_status`` to ``path``, and the rest to ``quarantine_path``.

    The input is read only once: all rows are written partitioned by status, and the valid partition is then
    moved out. Only quarantined rows keep the status column. They drop the ``partition_by`` columns, which
    would otherwise produce many small files.
    """
    spark = rows.sparkSession
    if is_published(spark, path):
        return open_dataset(spark, path)
    partition_exprs = {
        name: when(col(status_col) == valid_status, col(name)) for name in partition_by
    }
    with staged(spark, path) as staging_path:
        combined_path = f"{staging_path}-sifting"
        write_folders(
            rows.withColumns(partition_exprs),
            combined_path,
            [status_col, *partition_by],
            arranged=arranged,
        )
        write_info(
            rows.drop(status_col), f"{combined_path}/{status_col}={valid_status}", info
        )
        files.rename_new(
            spark, f"{combined_path}/{status_col}={valid_status}", staging_path
        )
        if not is_published(spark, quarantine_path):
            write_info(rows.drop(*partition_by), combined_path)
            files.rename_new(spark, combined_path, quarantine_path)
    return read_partition_folders(spark, path, rows.drop(status_col).schema)
