"""Numeric expressions that safely handle nulls, NaN and infinities."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def double_sql(value: float) -> str:
    """Format a value as a SQL double literal. Without the suffix Spark would parse ``0.5`` as a decimal."""
    return f"{float(value)!r}D"


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a large expression in a generator to block predicate pushdown.

    Spark pushes a filter on a regular column down to the scan and inlines the column's expression, expanding
    each intermediate value at every reference. A filter on generator output is not pushed down.
    """
    return explode(array(column))


def is_finite_sql(value: str) -> str:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison rejects both."""
    return f"abs({value}) < double('inf')"


def all_finite(*values: str) -> Column:
    """Check whether all values are finite. Never true if any value is null."""
    return expr(" AND ".join(is_finite_sql(value) for value in values))


def finite_or_null_sql(value: str) -> str:
    """Replace non-finite values with null so that aggregates ignore them."""
    return f"if({is_finite_sql(value)}, {value}, NULL)"


def finite_mean(value: str) -> Column:
    """Return the mean of the finite values in a group, or null if there are none."""
    return expr(f"avg({finite_or_null_sql(value)})")


def finite_sum(values: str, depth: int = 1) -> Column:
    """Sum the finite values in an array nested ``depth`` levels deep. Null arrays contribute 0."""

    def aggregate_sql(items: str, initial_value: str, level: int) -> str:
        item, acc = f"item{level}", f"total{level}"
        if level < depth:
            merge_expr = aggregate_sql(item, acc, level + 1)
        else:
            merge_expr = f"if({is_finite_sql(item)}, {acc} + {item}, {acc})"
        return f"coalesce(aggregate({items}, {initial_value}, ({acc}, {item}) -> {merge_expr}), {initial_value})"

    return expr(aggregate_sql(values, "0D", 1))
