"""Raw records partitioned by the publisher's source file, so each file's records can be read independently.

::

    records/_files/*.parquet              file_path, file_key, n_records
    records/file_key=<digest>/*.parquet   the records of one file_path
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyweave.sources import datasets
from skyweave.sources.pruning import read_partitions
from skyweave.sources.writing import write_folders

# Hash the path, since it may be too long or contain characters that are unsafe in a directory name.
_FILE_KEY = "left(sha2(file_path, 256), 32) AS file_key"


class FiledRecords:
    """A record store under ``root``, partitioned by source file."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def write(cls, df: DataFrame, root: str) -> "FiledRecords":
        """Write records partitioned by a hash of ``file_path``. Skip the write if the store already exists."""
        spark = df.sparkSession
        keyed_df = df.selectExpr("*", _FILE_KEY)
        if not datasets.is_published(spark, root):
            manifest_df = (
                df.groupBy("file_path")
                .agg(expr("count(*) AS n_records"))
                .selectExpr("*", _FILE_KEY)
            )
            with datasets.staged(spark, root) as staging_path:
                write_folders(keyed_df, staging_path, ["file_key"])
                write_folders(manifest_df, f"{staging_path}/_files")
                datasets.write_info(keyed_df, staging_path)
        return cls(spark, root)

    @cached_property
    def files(self) -> DataFrame:
        """The file manifest: each stored ``file_path`` with its ``n_records``."""
        return self.spark.read.parquet(f"{self.root}/_files")

    def read(self, requested_df: DataFrame) -> DataFrame:
        """Read the records for each ``file_path`` in ``requested_df`` without opening any other data files."""
        schema = datasets.read_stored_schema(self.spark, self.root)
        return read_partitions(
            self.root, schema, requested_df.selectExpr(_FILE_KEY), self.files
        ).drop("file_key")
