"""Join and union helpers that handle skewed keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

_SLOT_BYTES = 8
_WEIGHED_ROWS = 256
# Salt buckets per task. This also bounds the number of salted keys per task.
_SHARES_PER_TASK = 16


def is_small(table: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits.

    Strings, binaries, arrays and maps are measured recursively, since compressed file size is a poor estimate of
    in-memory size. If ``n_rows`` (an upper bound on the row count) is given, the scan is skipped when the table has
    no variable-length columns or the bound already exceeds the row limit.
    """
    if n_rows is not None and n_rows > MAX_BROADCAST_ROWS:
        return False
    fixed_bytes, size_exprs = _row_bytes(table)
    variable_bytes = 0
    if size_exprs or n_rows is None:
        n_rows, variable_bytes = table.agg(
            count("*"), F.sum(_total_bytes(0, size_exprs))
        ).first()
    return (
        n_rows <= MAX_BROADCAST_ROWS
        and n_rows * fixed_bytes + (variable_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join if a materialized table passes :func:`is_small`, and a sort-merge join otherwise.

    Without the merge hint, Spark would choose a strategy from the table's compressed file size.
    """
    return table.hint("broadcast" if is_small(table, n_rows) else "merge")


def estimate_row_bytes(table: DataFrame) -> float:
    """Estimate the average in-memory row size from the first few rows. Suitable for sizing tasks."""
    fixed_bytes, size_exprs = _row_bytes(table)
    return fixed_bytes + fmean(
        [
            size
            for (size,) in table.select(_total_bytes(0, size_exprs)).take(_WEIGHED_ROWS)
        ]
        or [0]
    )


def _row_bytes(table: DataFrame) -> tuple[int, list[Column]]:
    return _estimate_bytes(
        [
            (col(name), field.dataType)
            for name, field in zip(quoted_columns(table), table.schema)
        ]
    )


def _estimate_bytes(
    values: Iterable[tuple[Column, DataType]],
) -> tuple[int, list[Column]]:
    """Estimate the in-memory size of ``values`` as a fixed byte count and a list of per-row size expressions."""
    fixed_bytes, size_exprs = 0, []
    for value, dtype in values:
        fixed_bytes += _SLOT_BYTES
        if isinstance(dtype, StringType | BinaryType):
            size_exprs.append(zeroifnull(octet_length(value)))
        elif isinstance(dtype, ArrayType):
            size_exprs.append(_list_bytes(value, dtype.elementType))
        elif isinstance(dtype, MapType):
            size_exprs += [
                _list_bytes(map_keys(value), dtype.keyType),
                _list_bytes(map_values(value), dtype.valueType),
            ]
        elif isinstance(dtype, StructType):
            nested_bytes, nested_exprs = _estimate_bytes(
                (value[field.name], field.dataType) for field in dtype
            )
            fixed_bytes = fixed_bytes + nested_bytes
            size_exprs = size_exprs + nested_exprs
    return fixed_bytes, size_exprs


def _list_bytes(items: Column, kind: DataType) -> Column:
    return zeroifnull(
        aggregate(
            items,
            _total_bytes(0, []),
            lambda acc, item: acc + _total_bytes(*_estimate_bytes([(item, kind)])),
        )
    )


def _total_bytes(fixed_bytes: int, size_exprs: Sequence[Column]) -> Column:
    return sum(size_exprs, lit(fixed_bytes).cast("long"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    send_digest: bool = True,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if the join does not share its partitioning
    with an adjacent step, and here one of those is usually an aggregation on the same keys. Adding a hash of the
    keys to the join condition forces separate shuffles for the join.

    The hash does not compress, so it adds significant overhead to narrow rows. With ``send_digest=False`` it is
    recomputed after the shuffle, which suits short keys. AQE sizes tasks by shuffle bytes, so each task may then
    get more rows. Right and full joins always shuffle the hash.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if mismatched_keys := [key for key in keys if row_types[key] != table_types[key]]:
        raise TypeError(
            f"the two sides disagree on the type of {', '.join(mismatched_keys)}"
        )
    if not send_digest and how.startswith(("inner", "left")):
        key_aliases = {key: f"_table_{key}" for key in keys}
        digest_condition = xxhash64(*keys) == xxhash64(*key_aliases.values())
        key_conditions = [col(key) == col(key_aliases[key]) for key in keys]
        joined = rows.join(
            table.withColumnsRenamed(key_aliases),
            [digest_condition, *key_conditions],
            how,
        )
        return joined.select(
            *keys, *quoted_columns(joined.drop(*keys, *key_aliases.values()))
        )
    digest_sql = f"xxhash64({', '.join(keys)}) AS _digest"
    joined = rows.selectExpr("*", digest_sql).join(
        table.selectExpr("*", digest_sql), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def task_count(spark: SparkSession, n_rows: float, rows_per_task: int) -> int:
    """Return the number of tasks needed for at most ``rows_per_task`` rows each, with at least one per core."""
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    source: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join materialized ``rows`` to a table that greatly expands them, with about ``rows_per_task`` rows per task.

    AQE sizes tasks by compressed input bytes, which do not predict the join's output size, so this partitions by
    row count instead. Hot keys are salted, and their rows in ``table`` are replicated to every salt bucket.

    If ``rows`` only adds columns to a materialized table, pass that table as ``source`` to count it instead.
    Pass ``n_rows`` if the row count is already known.
    """
    source = rows if source is None else source
    n_rows = source.count() if n_rows is None else n_rows
    if n_rows <= rows_per_task:
        return rows.join(table, list(keys))
    n_tasks = task_count(rows.sparkSession, n_rows, rows_per_task)
    bucket_count = expr(
        f"ceil(count(*) / {math.ceil(rows_per_task / _SHARES_PER_TASK)}) AS _shares"
    )
    hot_keys = source.groupBy(*keys).agg(bucket_count).filter("_shares > 1")
    # Both sides need this small set of keys, so collect it to avoid computing it twice.
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
    )

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        salted = df.join(hot_keys, list(keys), "left").withColumn(
            "_share", expr(salt_sql)
        )
        return salted.drop("_shares").repartition(n_tasks, *keys, "_share")

    salted_rows = salt_and_repartition(
        rows, f"pmod(xxhash64({', '.join(quoted_columns(source))}), nvl(_shares, 1))"
    )
    replicated_table = salt_and_repartition(
        table, "explode(sequence(0L, nvl(_shares, 1) - 1))"
    )
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_share"]).drop(
        "_share"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to the SQL sort expression ``order``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _place"
    )
    return rows.selectExpr("*", row_number_sql).filter("_place = 1").drop("_place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Rename every column ``c`` to ``<prefix>_c``."""
    return rows.toDF(*(f"{prefix}_{name}" for name in rows.columns))


def quoted_columns(rows: DataFrame) -> list[str]:
    """Return backtick-quoted column names for use in SQL expressions."""
    return [f"`{name}`" for name in rows.columns]
