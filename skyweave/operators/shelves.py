"""Static tables written once, partitioned or sorted so that each micro-batch reads only the data it may match."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from skyweave.functions.numeric import double_sql
from skyweave.functions.sky import is_valid_position
from skyweave.operators.grid import node_sql, explode_to_tiles
from skyweave.operators.sieve import prefilter_by_keys
from skyweave.operators.vectors import as_probes
from skyweave.sources.batches import BatchFolders

# This side length divides the sky into about 2,600 regions.
REGION_ARCSEC = 4 * 3600


def with_region(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid position and add their ``region`` ID."""
    return df.filter(is_valid_position()).withColumn(
        "region", expr(node_sql("ra", "decl", double_sql(REGION_ARCSEC)))
    )


def find_nearby_regions(df: DataFrame, radius_arcsec: float) -> list[int]:
    """Return the IDs of the regions within the radius of any row in ``df``."""
    probes = as_probes(df.selectExpr("0 AS row_id", "ra", "decl"))
    return collect_partition_values(
        explode_to_tiles(probes, double_sql(radius_arcsec), double_sql(REGION_ARCSEC)),
        col("node"),
    )


def collect_partition_values(df: DataFrame, partition_col: Column) -> list:
    """Collect the distinct partition values in ``df``. The result size is bounded by the table's partition count."""
    return (
        df.select(partition_col.alias("folder")).agg(collect_set("folder")).first()[0]
    )


class RegionPartitionedStore:
    """Positions partitioned by sky region. ``build_df`` is called only if ``path`` is not yet populated."""

    def __init__(
        self, spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
    ) -> None:
        self._table = BatchFolders(spark, path, "region")
        if not self._table.numbers():
            self._table.add(with_region(build_df()))

    def near(self, df: DataFrame, radius_arcsec: float) -> DataFrame:
        """Read the region partitions within the radius of any row in ``df``."""
        return self._table.read(find_nearby_regions(df, radius_arcsec)).drop("region")


class IdSortedStore:
    """A catalog sorted by ``object_id``. It is written only if ``path`` is not yet populated."""

    def __init__(self, path: str, catalog: DataFrame) -> None:
        table = BatchFolders(catalog.sparkSession, path, sort_by=["object_id"])
        table.add(catalog, batch=0)
        self._rows = table.read()

    def for_ids(self, df: DataFrame) -> DataFrame:
        """Read the rows whose ``object_id`` is in ``df``, using page skipping. May include a few false positives."""
        return prefilter_by_keys(self._rows, df.select("object_id"))
