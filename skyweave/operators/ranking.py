"""Ranks and medians within groups of any size.

A window function would sort each group in one task. Here the rows are range-partitioned, so a large
group spans many partitions, and only one summary row per group and partition goes through a window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from skyweave.sources.layout import GROUP_SIZE
from skyweave.sources.scratch import materialize


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the group size ``n_ranked``."""
    sort_cols = [*group_cols, *order_cols]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    ).withColumn("_run", struct("_slice", *group_cols))
    group_window = Window.partitionBy(*(f"_run.{name}" for name in group_cols))
    n_preceding = F.sum("size").over(group_window.orderBy("_run._slice")) - col("size")
    offsets = materialize(
        sorted_df.groupBy("_run")
        .agg(expr("count(*) AS size"), expr("min(_place) AS start"))
        .select(
            "_run",
            (n_preceding - col("start")).alias("_shift"),
            F.sum("size").over(group_window).alias("n_ranked"),
        )
    )
    ranked = sorted_df.join(offsets, "_run").withColumn("rank", expr("_place + _shift"))
    return ranked.drop("_run", "_slice", "_place", "_shift")


def with_object_groups(
    df: DataFrame, cell_col: str = "healpix", group_size: int = GROUP_SIZE
) -> DataFrame:
    """Add ``rank_in_cell`` and ``object_group_id``.

    Each cell's rows are ordered by ``object_id`` and ``row_id`` and split into groups of ``group_size``,
    numbered from 0. Pass a narrow DataFrame, because all columns go through the sort.
    """
    if group_size < 1:
        raise ValueError(f"group size must be positive, got {group_size}")
    return (
        with_rank(df, [cell_col], ["object_id", "row_id"])
        .withColumnRenamed("rank", "rank_in_cell")
        .withColumn("object_group_id", expr(f"int(rank_in_cell div {group_size})"))
        .drop("n_ranked")
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count ``n`` and exact ``median`` of the non-null values in each group."""
    values = df.select(*group_cols, value_col).filter(f"{value_col} IS NOT NULL")
    return (
        with_rank(values, group_cols, [value_col])
        .filter("rank IN ((n_ranked - 1) div 2, n_ranked div 2)")
        .groupBy(*group_cols)
        .agg(expr("max(n_ranked) AS n"), expr(f"avg({value_col}) AS median"))
    )
