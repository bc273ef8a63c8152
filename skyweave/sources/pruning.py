"""Partition and file pruning driven by a DataFrame of keys. Each strategy is exact for any number of keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat, concat_ws, lit, xxhash64
from pyspark.sql.types import StructType

from skyweave.sources import datasets, files
from skyweave.sources.scratch import materialize

MAX_NAMED_FOLDERS = 50_000
MAX_FILTER_VALUES = 4096
# Beyond this many partitions, the scan's file listing would not fit on the driver either.
MAX_PRUNING_KEYS = 4_000_000


def read_partitions(
    root: str,
    schema: StructType,
    requested_df: DataFrame,
    manifest_df: DataFrame | None = None,
) -> DataFrame:
    """Read the requested partitions under ``root``. ``requested_df`` holds the partition columns in directory order.

    Given a manifest of existing partitions, up to ``MAX_NAMED_FOLDERS`` requested paths are passed directly to the
    reader, and no other directory is listed. Otherwise, the requested top-level directories are listed and then
    pruned by :func:`prune_partitions`.
    """
    spark = requested_df.sparkSession
    partition_cols = requested_df.columns
    if manifest_df is not None:
        requested_df = manifest_df.join(
            requested_df.distinct(), partition_cols, "left_semi"
        ).select(*partition_cols)
        paths = _collect_values(
            requested_df.select(_build_partition_path(partition_cols)).limit(
                MAX_NAMED_FOLDERS + 1
            )
        )
        if len(paths) <= MAX_NAMED_FOLDERS:
            return datasets.read_partition_folders(spark, root, schema, sorted(paths))
    listing_df = spark.createDataFrame(
        pa.table({"folder": pa.array(files.children(spark, root), pa.string())})
    )
    top_dirs = _collect_values(
        listing_df.join(
            requested_df.select(_build_partition_path(partition_cols[:1])).distinct(),
            "folder",
            "left_semi",
        )
    )
    return prune_partitions(
        datasets.read_partition_folders(spark, root, schema, sorted(top_dirs)),
        requested_df,
    )


def prune_partitions(rows: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Restrict a scan to the partitions in ``requested_df``, whose columns must be partition columns of the scan.

    Small key sets become a static partition filter. Larger ones use dynamic partition pruning, so the plan size
    does not depend on the number of keys. The columns are concatenated into a composite key, because pruning on
    each column separately would match every combination of their values.
    """
    key = (
        concat_ws("/", *requested_df.columns)
        if len(requested_df.columns) > 1
        else col(requested_df.columns[0])
    )
    keys = requested_df.dropna().select(key.alias("_partition")).distinct()
    if (
        len(key_values := _collect_values(keys.limit(MAX_FILTER_VALUES + 1)))
        <= MAX_FILTER_VALUES
    ):
        return rows.filter(key.isin(key_values))
    keys = materialize(keys)
    if keys.count() <= MAX_PRUNING_KEYS:
        # Dynamic partition pruning only applies if the key side is broadcast and has a filter.
        keys = broadcast(keys.filter("string(_partition) <> ''"))
    return rows.join(keys, key == col("_partition"), "left_semi")


def prune_files(scan_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Restrict a scan to the paths in the single column of ``requested_df``, formatted like ``_metadata.file_path``.

    This collects one hash per requested file to the driver, which already holds an entry for every file in the scan.
    """
    path_hashes = _collect_values(
        requested_df.select(xxhash64(*requested_df.columns)).distinct()
    )
    if len(path_hashes) == files.count_input_files(scan_df):
        return scan_df
    hashed_df = scan_df.withColumn(
        "_file", xxhash64(scan_df.metadataColumn("_metadata")["file_path"])
    )
    return hashed_df.filter(
        f"_file IN ({', '.join(f'{path_hash}L' for path_hash in path_hashes) or 'NULL'})"
    ).drop("_file")


def prune_files_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Restrict a scan to the files that contain any value in the single column of ``keys``.

    A first pass reads only the key column. The input is returned unchanged unless it is a direct multi-file scan.
    """
    if files.count_input_files(rows) <= 1:
        return rows
    try:
        with_path_df = rows.withColumn(
            "_file", rows.metadataColumn("_metadata")["file_path"]
        )
    except AnalysisException:
        return rows
    return prune_files(
        rows, with_path_df.join(keys, keys.columns, "left_semi").select("_file")
    )


def _build_partition_path(partition_cols: Sequence[str]) -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in partition_cols)
    ).alias("folder")


def _collect_values(df: DataFrame) -> list:
    return [value for (value,) in df.collect()]
