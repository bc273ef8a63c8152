"""Cross-match two surveys and return a pair catalog or merged rows.

Each left row is matched to its nearest right row across the whole sky. Pairs within the match radius are
then filtered to those with the same ``healpix`` on both sides. The order matters: matching within each cell
could pair a row near a boundary with its second-nearest neighbour. A right row may match multiple left rows.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, raise_error, when
from pyspark.sql.types import StructType

from skyweave.functions.sky import plain_midpoint, is_valid_position_sql
from skyweave.operators.heavy import CellRoute
from skyweave.operators.joins import (
    prefix_columns,
    spread_join,
    estimate_row_bytes,
    union_all,
)
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, SIDES, nearest
from skyweave.operators.sieve import prune_and_prefilter
from skyweave.session import map_concurrently
from skyweave.sources.pruning import prune_partitions
from skyweave.sources.scratch import materialize

COORDINATE_COLUMNS = ("row_id", "object_id", "ra", "decl", "healpix")
PAYLOAD_BYTES_PER_TASK = 128 << 20


def merged_schema(left: StructType, right: StructType) -> StructType:
    """Return the left fields in order, followed by the right-only fields. Shared fields use the right type.

    Names are compared case-insensitively, matching Spark's column resolution.
    """
    fields = {field.name.lower(): field for field in [*left.fields, *right.fields]}
    return StructType(list(fields.values()))


class CrossMatch:
    """Cross-match of two surveys with ``row_id``, ``object_id``, ``ra``, ``decl`` and ``healpix`` columns.

    The search uses only these columns. All others, notably spectra and images, are joined to the
    resulting pairs on ``row_id``.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        names: Sequence[str] = SIDES,
        radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    ) -> None:
        self.left = left
        self.right = right
        self.names = tuple(names)
        self._sides = dict(zip(names, (left, right)))
        self._is_stored = False
        self.initial_pairs = nearest(
            left.select(*COORDINATE_COLUMNS),
            right.select(*COORDINATE_COLUMNS),
            radius_arcsec,
            names,
        )

    def materialize(self) -> "CrossMatch":
        """Run the search and materialize the pairs for reuse across multiple outputs."""
        if not self._is_stored:
            self.initial_pairs, self._is_stored = materialize(self.initial_pairs), True
        return self

    @property
    def pairs(self) -> DataFrame:
        """The pairs that pass the same-cell filter, with both sides' coordinates and ``sep_arcsec``."""
        return self.initial_pairs.filter(same_cell_sql(self.names))

    def catalog(
        self,
        columns: Sequence[str] | None = None,
        midpoint: Callable[[str, str, str, str], dict[str, Column]] = plain_midpoint,
    ) -> DataFrame:
        """Return one row per pair with all columns of both surveys, or only ``columns`` if given.

        Column names present on both sides are prefixed with the survey name. Each pair also gets the
        left row's ``object_id`` and ``healpix``, and the ``midpoint`` of the two positions.
        """
        left, right = self.names
        if unknown_columns := set(columns or ()).difference(
            self.left.columns, self.right.columns
        ):
            raise ValueError(f"neither survey has {', '.join(sorted(unknown_columns))}")
        selected = [
            (survey, name)
            for survey, side in self._sides.items()
            for name in (side.columns if columns is None else columns)
            if name in side.columns
        ]
        name_counts = Counter(name.lower() for _, name in selected)
        select_exprs = [
            (
                f"`{survey}_{name}`"
                if name_counts[name.lower()] > 1
                else f"`{survey}_{name}` AS `{name}`"
            )
            for survey, name in selected
        ]
        projected_sides = {
            survey: side.drop(
                *(
                    name
                    for name in side.columns
                    if name != "row_id" and (survey, name) not in selected
                )
            )
            for survey, side in self._sides.items()
        }
        return (
            self._with_columns(projected_sides)
            .withColumns(
                midpoint(f"{left}_ra", f"{left}_decl", f"{right}_ra", f"{right}_decl")
            )
            .selectExpr(
                *select_exprs,
                "sep_arcsec",
                f"{left}_object_id AS object_id",
                "ra",
                "decl",
                f"{left}_healpix AS healpix",
            )
        )

    def merged(self, *pair_columns: str) -> DataFrame:
        """Return one row per pair with the :func:`merged_schema` columns, then ``pair_columns`` from :attr:`pairs`."""
        return merge_sides(self._with_columns(self._sides), self._sides, *pair_columns)

    def totals(self) -> DataFrame:
        """Return one row of counts: total and invalid rows per survey, and pairs before and after the cell filter."""
        same_cell = same_cell_sql(self.names)
        input_counts = [
            side.selectExpr(
                f"count(*) AS n_{name}",
                f"count_if({is_valid_position_sql()} IS NOT TRUE) AS n_{name}_unusable",
            )
            for name, side in zip(self.names, (self.left, self.right))
        ]
        pair_counts = self.initial_pairs.selectExpr(
            "count(*) AS n_initial",
            f"count_if({same_cell} IS NOT TRUE) AS n_lost_at_borders",
            f"count_if({same_cell}) AS n_final",
            f"count(DISTINCT if({same_cell}, {self.names[0]}_healpix, NULL)) AS n_cells",
        )
        input_metrics = [
            f"n_{name}{suffix}" for suffix in ("", "_unusable") for name in self.names
        ]
        return union_all([*input_counts, pair_counts]).selectExpr(
            *(
                f"sum({metric}) AS {metric}"
                for metric in [*input_metrics, *pair_counts.columns]
            )
        )

    def per_cell(self) -> DataFrame:
        """Aggregate valid left rows, dropped and retained pairs, and distinct right matches by left ``healpix``."""
        left, right = self.names
        pairs = self.initial_pairs.selectExpr(
            f"{left}_healpix AS healpix",
            f"{same_cell_sql(self.names)} AS kept",
            f"{right}_row_id",
            "sep_arcsec",
        )
        return (
            union_all(
                [self.left.filter(is_valid_position_sql()).select("healpix"), pairs]
            )
            .groupBy("healpix")
            .agg(
                expr(f"count_if(sep_arcsec IS NULL) AS n_{left}"),
                expr("count_if(NOT kept) AS n_lost"),
                expr("count_if(kept) AS n_kept"),
                expr(f"count(DISTINCT if(kept, {right}_row_id, NULL)) AS n_partners"),
                expr("avg(if(kept, sep_arcsec, NULL)) AS mean_sep_arcsec"),
            )
        )

    def _with_columns(self, sides: dict[str, DataFrame]) -> DataFrame:
        if any(map(_list_depth, sides.values())):
            self.materialize()
        return with_payloads(self.pairs, sides)


def same_cell_sql(names: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether both rows of a pair have the same ``healpix``."""
    return f"({names[0]}_healpix = {names[1]}_healpix)"


def with_sides(
    pairs: DataFrame, sides: dict[str, DataFrame], pairs_per_task: int | None = None
) -> DataFrame:
    """Join each side's columns to the pairs as ``<survey>_<column>``, skipping those already present.

    For materialized pairs, ``pairs_per_task`` sets an approximate limit on the number of pairs in each task.
    """
    joined, n_pairs = pairs, pairs.count() if pairs_per_task else None
    for survey, side in sides.items():
        prefixed, key = prefix_columns(side, survey), f"{survey}_row_id"
        missing = [
            f"`{name}`" for name in prefixed.columns if name not in joined.columns
        ]
        if missing and pairs_per_task:
            joined = spread_join(
                joined,
                prefixed.selectExpr(key, *missing),
                [key],
                pairs_per_task,
                pairs,
                n_pairs,
            )
        elif missing:
            joined = joined.join(prefixed.selectExpr(key, *missing), key)
    return joined


def with_payloads(
    pairs: DataFrame, sides: dict[str, DataFrame], copies: float = 1
) -> DataFrame:
    """Apply :func:`with_sides` to materialized pairs and sides that may contain spectra or images.

    For sides with such payloads, files and row groups without a match are pruned, and the remaining unmatched rows
    are filtered at the scan. These sides are joined last and never broadcast, since they may be far larger in memory
    than on disk. For the same reason, and because a record is duplicated for each of its pairs, tasks are sized by
    the in-memory size of the joined rows. If the caller replicates those rows, set ``copies`` to the average
    replication factor so that task sizing accounts for it.
    """
    spark = pairs.sparkSession
    names = _sort_by_list_depth(sides)
    pruned = map_concurrently(
        spark, lambda name: _prune_side(pairs, name, sides[name]), names
    )
    payload_sides = [name for name in names if _list_depth(sides[name])]
    pair_bytes = sum(
        map_concurrently(
            spark, lambda name: estimate_row_bytes(pruned[name]), payload_sides
        ).values()
    )
    pairs_per_task = (
        max(int(math.ceil(PAYLOAD_BYTES_PER_TASK / pair_bytes) / copies), 1)
        if payload_sides
        else None
    )
    return with_sides(pairs, pruned, pairs_per_task)


def with_payloads_by_cell(
    pairs: DataFrame, sides: dict[str, DataFrame], cell: str | None = None
) -> DataFrame:
    """Join as in :func:`with_payloads`, partitioned for writing by sky cell. The heaviest side is shuffled only once.

    If all sides have coordinate columns and ``cell`` names the column of ``pairs`` that holds the shared ``healpix``,
    every side is shuffled only once. Matching rows are then co-partitioned by cell and declination, and cells
    without a pair are pruned.
    """
    if cell:
        cells = pairs.selectExpr(f"{cell} AS healpix")
        sides = map_concurrently(
            pairs.sparkSession, lambda name: prune_partitions(sides[name], cells), sides
        )
    sides_by_key = {
        f"{name}_row_id": sides[name] for name in reversed(_sort_by_list_depth(sides))
    }
    missing = {
        f"{name}_row_id": [
            f"`{col}` AS `{name}_{col}`"
            for col in side.columns
            if f"{name}_{col}" not in pairs.columns
        ]
        for name, side in sides.items()
    }
    return CellRoute(
        pairs, sides_by_key, order=("decl", "ra") if cell else (), aligned=bool(cell)
    ).join(missing)


def with_checked_ids(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a check that fails if a record's ``<survey>_object_id`` differs from the pair's ``<survey>_paired_id``."""
    for name in names:
        actual_id = F.col(f"{name}_object_id")
        expected_id = F.col(f"{name}_paired_id")
        error_message = format_string(
            f"fetched {name} object %s for a pair with object %s",
            actual_id,
            expected_id,
        )
        df = df.filter(
            when(actual_id.eqNullSafe(expected_id), True).otherwise(
                raise_error(error_message)
            )
        )
    return df


def _sort_by_list_depth(sides: dict[str, DataFrame]) -> list[str]:
    return sorted(sides, key=lambda name: _list_depth(sides[name]))


def _prune_side(pairs: DataFrame, survey: str, side: DataFrame) -> DataFrame:
    return (
        prune_and_prefilter(side, pairs.selectExpr(f"{survey}_row_id AS row_id")).hint(
            "merge"
        )
        if _list_depth(side)
        else side
    )


def _list_depth(rows: DataFrame) -> int:
    """Return the maximum array nesting depth of the schema: 0 for catalogs, 1 for spectra, more for images."""
    array_prefixes = re.findall(r"(?:array<)+", rows.schema.simpleString())
    return max((prefix.count("<") for prefix in array_prefixes), default=0)


def merge_sides(
    pairs: DataFrame, sides: dict[str, DataFrame], *pair_columns: str
) -> DataFrame:
    """Project the output of :func:`with_sides` onto the :func:`merged_schema` of the sides."""
    schema = reduce(merged_schema, (side.schema for side in sides.values()))
    survey_by_col = {
        name: survey for survey, side in sides.items() for name in side.columns
    }
    return pairs.selectExpr(
        *(f"`{survey_by_col[name]}_{name}` AS `{name}`" for name in schema.names),
        *pair_columns,
    )


def check_match_count(actual: int, expected: int | None) -> None:
    """Raise ``ValueError`` if ``expected`` is set and differs from the actual match count."""
    if expected is not None and actual != expected:
        raise ValueError(f"expected {expected} matches, found {actual}")
