"""Bucketed, sorted Parquet datasets that Spark can join and aggregate on their bucket keys without a shuffle.

Spark stores bucketing metadata only in its catalog. Each read or write registers an external table and drops it
immediately afterwards, so only the directory persists and any session with the same bucket spec can read it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyweave.sources import files
from skyweave.sources.writing import get_write_options


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``keys``, with one file per bucket sorted by those keys."""

    keys: Sequence[str]
    count: int

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket."""
        return rows.repartition(self.count, *self.keys)

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows``, which must have one partition per bucket, as returned by :meth:`arrange` or :meth:`read`."""
        spark = rows.sparkSession
        with _temporary_table_name(spark) as table_name:
            writer = rows.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualify_path(spark, path),
                **get_write_options(spark),
            )

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read data written with this bucket spec from a directory or a glob pattern such as ``{a,b}``."""
        keys_sql = ", ".join(self.keys)
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
                    CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"skyweave_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
