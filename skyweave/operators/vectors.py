"""Internal representation of the two sides of a spatial join.

*Probes* are the query rows; their columns are prefixed ``a_`` and their unit vector is ``ax``,
``ay``, ``az``. *Points* are the rows being searched, with ``b`` in place of ``a``. Distances are
squared chord lengths, which need no trigonometry, and ``reach`` is a probe's maximum search distance.
Unit vectors avoid the wraparound at ra 0 and the singularities at the poles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.numeric import double_sql
from skyweave.functions.sky import (
    squared_chord_to_arcsec_sql,
    chord_length_sql,
    unit_vector_sql,
    is_valid_position_sql,
)

AXES = "xyz"


def squared_length_sql(component: str) -> str:
    """Return SQL for the sum of squares over the axes; ``{0}`` in ``component`` is the axis placeholder."""
    square = f"({component}) * ({component})"
    return f"({' + '.join(square.format(axis) for axis in AXES)})"


SQUARED_CHORD = squared_length_sql("a{0} - b{0}")
SEP_ARCSEC = f"{squared_chord_to_arcsec_sql(SQUARED_CHORD)} AS sep_arcsec"


def as_probes(df: DataFrame) -> DataFrame:
    """Return the rows with a valid position as probes."""
    return _prepare_join_side(df, "a")


def as_points(df: DataFrame) -> DataFrame:
    """Return the rows with a valid position as points."""
    return _prepare_join_side(df, "b")


def with_unit_vectors(df: DataFrame, side: str) -> DataFrame:
    """Recompute the unit vectors of probes (``a``) or points (``b``), so upstream shuffles need not carry them."""
    vector = unit_vector_sql(f"{side}_ra", f"{side}_decl")
    return df.withColumns(
        {f"{side}{axis}": expr(value) for axis, value in vector.items()}
    )


def reach_sql(radius_arcsec: str) -> str:
    """Return SQL for the ``reach`` of a radius, padded to cover any rounding error."""
    return f"pow({chord_length_sql(radius_arcsec)} + 1e-14, 2)"


def ring_sql(squared_chord: str, edges: Sequence[float]) -> str:
    """Return SQL for the ring index: the number of ascending ``edges`` at or below ``squared_chord``."""
    return f"({' + '.join(f'int({squared_chord} >= {double_sql(edge)})' for edge in edges)})"


def assign_rings(pairs: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Filter to pairs inside the outermost edge and add their ``ring`` index and a count ``n`` of 1."""
    pairs_in_range = pairs.selectExpr("*", f"{SQUARED_CHORD} AS gap").filter(
        f"gap < {double_sql(edges[-1])}"
    )
    return pairs_in_range.selectExpr(
        "*", f"{ring_sql('gap', edges)} AS ring", "1L AS n"
    )


def rename_pair_columns(
    pairs: DataFrame, side_names: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Replace the two sides' column prefixes with ``side_names`` and drop the internal columns."""
    if side_names[0] == side_names[1] or not all(
        name.isidentifier() for name in side_names
    ):
        raise ValueError(
            f"the sides need two different names of letters, digits and _, got {tuple(side_names)}"
        )
    prefixes = dict(zip(("a_", "b_"), side_names))
    renamed_cols = [
        f"`{column}` AS `{name}_{column[2:]}`"
        for prefix, name in prefixes.items()
        for column in pairs.columns
        if column.startswith(prefix)
    ]
    return pairs.selectExpr(*renamed_cols, *extra_exprs)


def _prepare_join_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter(is_valid_position_sql()).selectExpr(
        *(f"`{column}` AS `{side}_{column}`" for column in df.columns),
        *(f"{value} AS {side}{axis}" for axis, value in unit_vector_sql().items()),
    )
