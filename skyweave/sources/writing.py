"""The single entry point for Parquet writes, with shared tuning options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Parquet pages have their own checksums. Skipping Hadoop's .crc sidecar files halves the file count of a
# partitioned write to a mounted file system. Other file systems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Keep pages small, since a page is the smallest unit decoded when filtering on a sorted column.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def get_write_options(spark: SparkSession) -> dict[str, str]:
    """Return the Parquet write options, without overriding a session's own ``fs.file.impl``."""
    return (
        {}
        if spark.sparkContext._jsc.hadoopConfiguration().get("fs.file.impl")
        else _NO_CHECKSUM_OPTIONS
    )


def write_folders(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    arranged: bool = False,
    **options: str,
) -> None:
    """Write Parquet to a new path, partitioned by ``partition_by``.

    Rebalancing coalesces each small partition into one file and splits large ones across tasks. Set ``arranged``
    to skip this shuffle if the rows are already distributed that way.
    """
    options |= get_write_options(rows.sparkSession)
    if partition_by:
        rows = rows if arranged else rows.hint("rebalance", *partition_by)
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    elif sort_by:
        rows = rows.orderBy(*sort_by)
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
