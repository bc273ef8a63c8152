"""Nested HEALPix cell indexing (Gorski et al. 2005, ApJ 622, 759).

The sphere has twelve base faces in three rows of four (north, equator, south). Each face contains
``nside`` by ``nside`` cells, with x increasing towards the north-east and y towards the north-west.
A cell index is the face index followed by the interleaved bits of x and y, so shifting right by two
bits gives the parent cell.

The formulas reuse intermediate values many times, so they are implemented as DataFrame transforms
that alias each value once rather than as single nested expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.functions.sky import (
    SKY_AREA_SQ_DEG,
    cos_decl_sql,
    is_valid_position_sql,
    wrapped_ra_sql,
)

PARTITION_NSIDE = 16
INDEX_NSIDE = 2048
MAX_NSIDE = 2**29
NO_CELL = -1

_CHUNK_BITS = 6
# Bit-interleaving lookup table: entry i is i with a zero inserted before each bit (its binary digits in base 4).
_SPREAD_TABLE = (
    f"array({', '.join(f'{int(format(i, 'b'), 4)}L' for i in range(2**_CHUNK_BITS))})"
)


def nside_to_order(nside: int) -> int:
    """Validate ``nside`` and return its HEALPix order, ``log2(nside)``."""
    if not 1 <= nside <= MAX_NSIDE or nside & (nside - 1):
        raise ValueError(
            f"nside must be a power of two from 1 to {MAX_NSIDE}, got {nside}"
        )
    return nside.bit_length() - 1


def cell_count(nside: int) -> int:
    """Return the number of cells covering the full sky."""
    return 12 * nside**2


def cell_area_sq_deg(nside: int | Column) -> float | Column:
    """Return the cell area in square degrees. All cells at a given resolution have equal area."""
    return SKY_AREA_SQ_DEG / (12.0 * nside * nside)


def max_search_radius_arcsec(nside: int) -> float:
    """Return a search radius guaranteed to stay within a cell and its immediate neighbours.

    The most sheared cells, near the poles, have a width of about 0.67 times the nominal side length.
    """
    return 0.5 * 3600 * math.sqrt(cell_area_sq_deg(nside))


def parent_cell(cell: str, nside: int, parent_nside: int) -> Column:
    """Return the cell at the coarser ``parent_nside`` that contains ``cell``."""
    if parent_nside > nside:
        raise ValueError(f"nside {parent_nside} is finer than nside {nside}")
    return F.expr(
        f"shiftright({cell}, {2 * (nside_to_order(nside) - nside_to_order(parent_nside))})"
    )


def is_on_parent_border(cell: str, nside: int, parent_nside: int) -> Column:
    """Check whether ``cell`` lies on the border of its parent cell at ``parent_nside``."""
    x_mask = sum(
        4**bit for bit in range(nside_to_order(nside) - nside_to_order(parent_nside))
    )
    return F.expr(
        " OR ".join(
            f"({cell} & {mask}) IN (0, {mask})" for mask in (x_mask, 2 * x_mask)
        )
    )


def with_cell(
    df: DataFrame, nside: int, output_col: str, ra: str = "ra", decl: str = "decl"
) -> DataFrame:
    """Set ``output_col`` to the cell index of each position, or to ``NO_CELL`` for invalid positions.

    ``_rising`` and ``_falling`` count the cell boundaries in each diagonal direction between the
    position and the projection origin. Their high bits encode the face and their low bits y and x.
    """
    order = nside_to_order(nside)
    max_coord = nside - 1
    face = (
        f"(shiftright(_lower, {order}) & 3)"
        f" + 4 * (1 + shiftright(_rising, {order}) - shiftright(_falling, {order}))"
    )
    cell_index = _nested_index_sql(
        face, f"_falling & {max_coord}", f"~_rising & {max_coord}", order
    )
    return _with_derived_column(
        df,
        output_col,
        f"coalesce(if({is_valid_position_sql(ra, decl)}, {cell_index}, NULL), {NO_CELL})",
        _quarters=f"{wrapped_ra_sql(ra)} / 90",
        _height=f"abs(sin(radians({decl})))",
        _from_pole=f"{nside} * {cos_decl_sql(decl)} / sqrt((1 + _height) / 3)",
        _lower=f"""if(_height <= 2 / 3,
            floor({nside} * (0.5D + _quarters) - {nside} * _height * 0.75D),
            {nside} * floor(_quarters)
                + least(floor((_quarters - floor(_quarters)) * _from_pole), {max_coord}))""",
        _upper=f"""if(_height <= 2 / 3,
            floor({nside} * (0.5D + _quarters) + {nside} * _height * 0.75D),
            {nside} * (floor(_quarters) + 2) - 1
                - least(floor((1 - (_quarters - floor(_quarters))) * _from_pole), {max_coord}))""",
        _rising=f"if({decl} >= 0, _lower, _upper)",
        _falling=f"if({decl} >= 0, _upper, _lower)",
    )


def with_neighbours(df: DataFrame, cell: str, nside: int, output_col: str) -> DataFrame:
    """Explode each row into one row for ``cell`` and one per cell sharing an edge or corner with it.

    This yields nine rows, or fewer at corners where only three base faces meet. An offset that crosses
    a face boundary normally maps to a face in the adjacent row. Towards a pole it maps to the adjacent
    face in the same row, rotated by 90 degrees, or to the opposite face across the pole.
    """
    order = nside_to_order(nside)
    max_coord = nside - 1
    offsets = ", ".join(f"struct({dx}, {dy})" for dx in (-1, 0, 1) for dy in (-1, 0, 1))
    exploded_df = (
        df.selectExpr(
            "*",
            f"shiftright({cell}, {2 * order}) AS _face",
            f"{_compact_bits_sql(cell, order)} AS _x",
            f"{_compact_bits_sql(f'shiftright({cell}, 1)', order)} AS _y",
        )
        .selectExpr("*", f"inline(array({offsets})) AS (_dx, _dy)")
        .selectExpr(
            "*",
            f"shiftright(_x + _dx, {order}) AS _off_x",
            f"shiftright(_y + _dy, {order}) AS _off_y",
            "1 - shiftright(_face, 2) AS _pole",
        )
        .filter("_off_x * _off_y <> if(_pole = 0, 1, -1)")
    )
    neighbours_df = _with_derived_column(
        exploded_df,
        output_col,
        f"coalesce({_nested_index_sql('_new_face', '_new_x', '_new_y', order)}, {NO_CELL})",
        _polewards="_pole * (_off_x + _off_y) > 0",
        _new_face="""CASE
            WHEN _polewards
                THEN (_face & 12) + ((_face + if(_off_x = _off_y, 2, _off_x - _off_y)) & 3)
            ELSE 4 * (1 - _pole - _off_x - _off_y)
                + ((_face + shiftright(abs(_pole) + _off_x - _off_y, 1)) & 3) END""",
        _new_x=f"if(_polewards, if(_off_y = 0, _y + _dy, _y), (_x + _dx) & {max_coord})",
        _new_y=f"if(_polewards, if(_off_x = 0, _x + _dx, _x), (_y + _dy) & {max_coord})",
    )
    return neighbours_df.drop(
        "_face", "_x", "_y", "_dx", "_dy", "_off_x", "_off_y", "_pole"
    )


def _with_derived_column(
    df: DataFrame, output_col: str, output_expr: str, **temp_cols: str
) -> DataFrame:
    aliased_exprs = (f"{expr} AS {alias}" for alias, expr in temp_cols.items())
    return (
        df.selectExpr("*", *aliased_exprs)
        .withColumn(output_col, F.expr(output_expr))
        .drop(*temp_cols)
    )


def _nested_index_sql(face: str, x: str, y: str, order: int) -> str:
    return (
        f"shiftleft(bigint({face}), {2 * order})"
        f" + {_spread_bits_sql(x, order)} + 2 * {_spread_bits_sql(y, order)}"
    )


def _spread_bits_sql(value: str, n_bits: int) -> str:
    chunks = (
        f"shiftleft({_SPREAD_TABLE}[int(shiftright({value}, {shift}) & {2**_CHUNK_BITS - 1})], {2 * shift})"
        for shift in range(0, n_bits, _CHUNK_BITS)
    )
    return f"({' | '.join(chunks) or 0})"


def _compact_bits_sql(value: str, n_bits: int) -> str:
    return (
        " | ".join(f"(shiftright({value}, {bit}) & {2**bit})" for bit in range(n_bits))
        or "0"
    )
