"""One-to-one cross-matching, in which each row is matched at most once."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.sky import is_valid_position
from skyweave.operators.components import connected_components
from skyweave.operators.joins import (
    first_per_key,
    lookup_join,
    prefix_columns,
    union_all,
)
from skyweave.operators.neighbours import (
    MATCH_RADIUS_ARCSEC,
    SIDES,
    RadiusSearch,
    count_pairs_by_ring,
    nearest,
    pairs_within,
)
from skyweave.operators.ranking import with_rank
from skyweave.session import run_concurrently
from skyweave.sources.scratch import materialize

# Maximum pairs per conflict group, enough for any tile that is not crowded.
# A task streams the pairs and keeps only the matched rows in memory.
PAIRS_PER_CONTEST = 10_000_000
_SHORT_QUEUE = 100
_RESULT = ("left_row_id", "right_row_id", "sep_arcsec")


def one_to_one(
    left: DataFrame,
    right: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    names: Sequence[str] = SIDES,
) -> DataFrame:
    """Return both ``row_id`` columns and ``sep_arcsec`` for a greedy one-to-one match.

    The result is equivalent to sorting all pairs within the radius by separation, left id and right id,
    and accepting each pair whose rows are both still unmatched. Pairs conflict only through shared rows,
    so the work splits into independent conflict groups (connected components, labelled ``contest``), and
    one task resolves many small groups. Dense regions and oversized groups are first reduced by
    distributed passes that accept mutual nearest neighbours, which the greedy order always accepts too.
    """
    spark = left.sparkSession
    left, right = (df.select("row_id", "ra", "decl") for df in (left, right))
    match_dfs = []
    while True:
        left_search, right_search = run_concurrently(
            spark,
            lambda: RadiusSearch(left, radius_arcsec),
            lambda: RadiusSearch(right, radius_arcsec),
        )
        if not (left_search.is_crowded or right_search.is_crowded):
            resolved_matches, oversized_pairs = _resolve_conflicts(
                materialize(right_search.pairs(left))
            )
            match_dfs.append(resolved_matches)
            if oversized_pairs is None:
                break
            left, right = (
                oversized_pairs.selectExpr(
                    *(f"{side}_{c} AS {c}" for c in ("row_id", "ra", "decl"))
                ).distinct()
                for side in SIDES
            )
        mutual_matches, left, right = _accept_mutual(left, right, radius_arcsec)
        match_dfs.append(mutual_matches)
    return union_all(match_dfs).toDF(
        *(f"{name}_row_id" for name in names), "sep_arcsec"
    )


def _resolve_conflicts(pairs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the matches of conflict groups that fit in a task, and the pairs of oversized groups, if any.

    A left row with no conflicts is matched to its nearest candidate. Only conflicting pairs leave the JVM.
    """
    min_left_ids = pairs.groupBy("right_row_id").agg(expr("min(left_row_id) AS v"))
    conflict_edges = pairs.join(min_left_ids, "right_row_id").selectExpr(
        "left_row_id AS u", "v", "left_ra AS ra", "left_decl AS decl"
    )
    labels = connected_components(conflict_edges.filter("u <> v")).toDF(
        "left_row_id", "contest"
    )
    conflict_free = pairs.join(labels, "left_row_id", "left_anti")
    conflict_free = first_per_key(
        conflict_free, ["left_row_id"], "sep_arcsec, right_row_id"
    ).select(*_RESULT)
    pairs = pairs.join(labels, "left_row_id")
    oversized_groups = (
        pairs.groupBy("contest").count().filter(f"count > {PAIRS_PER_CONTEST}")
    )
    oversized_pairs = None
    if not oversized_groups.isEmpty():
        oversized_groups = materialize(oversized_groups)
        oversized_pairs = materialize(
            pairs.join(oversized_groups, "contest", "left_semi")
        )
        pairs = pairs.join(oversized_groups, "contest", "left_anti")
    sorted_pairs = (
        pairs.select("contest", *_RESULT)
        .repartition("contest")
        .sortWithinPartitions("contest", "sep_arcsec", "left_row_id", "right_row_id")
    )
    return (
        conflict_free.union(
            sorted_pairs.mapInArrow(_make_greedy_matcher(), sorted_pairs.schema).drop(
                "contest"
            )
        ),
        oversized_pairs,
    )


def _make_greedy_matcher() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package installed."""

    def is_first_occurrence(ids: pa.Array) -> np.ndarray:
        codes = ids.dictionary_encode().indices.to_numpy()
        return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0

    def exclude_matched(
        pairs: pa.RecordBatch, matches: pa.RecordBatch
    ) -> pa.RecordBatch:
        return pairs.filter(
            pc.invert(
                pc.or_(*(pc.is_in(pairs[id_col], matches[id_col]) for id_col in (1, 2)))
            )
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_batches = []
        for batch in filter(len, batches):
            pairs = exclude_matched(batch, match_batches[0]) if match_batches else batch
            # A pair that ranks first for both of its rows is accepted regardless of the other pairs.
            while len(pairs):
                match_batches.append(
                    pairs.filter(
                        is_first_occurrence(pairs[1]) & is_first_occurrence(pairs[2])
                    )
                )
                pairs = exclude_matched(pairs, match_batches[-1])
                yield match_batches[-1]
            all_matches = pa.concat_batches(match_batches)
            match_batches = [
                all_matches.filter(
                    pc.equal(all_matches["contest"], batch["contest"][-1])
                )
            ]

    return match_partition


def _accept_mutual(
    left: DataFrame, right: DataFrame, radius_arcsec: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run one distributed pass and return its matches and the rows of each side that can still be matched.

    Rows at the same position form a group ranked by ``row_id``. Two groups that are mutual nearest
    neighbours are matched rank by rank in one step. If a third group ties, only their first rows are matched.
    A large group is also matched to a sequence of candidates; see :func:`_match_large_position_groups`.
    """
    spark = left.sparkSession
    ranked_dfs = run_concurrently(
        spark,
        lambda: _rank_within_position(left, right, radius_arcsec),
        lambda: _rank_within_position(right, left, radius_arcsec),
    )
    nearest_dfs = run_concurrently(
        spark,
        lambda: _find_nearest_candidates(*ranked_dfs, radius_arcsec, SIDES),
        lambda: _find_nearest_candidates(*ranked_dfs[::-1], radius_arcsec, SIDES[::-1]),
    )
    forward, backward = nearest_dfs
    id_cols = ["left_row_id", "right_row_id"]
    matches = forward.join(backward.select(*id_cols, "right_tied"), id_cols).drop(
        *id_cols
    )
    for side, rows in zip(SIDES, ranked_dfs):
        members = prefix_columns(rows, side).withColumnRenamed(f"{side}_rank", "rank")
        matches = matches.join(
            members, [name for name in members.columns if name in matches.columns]
        )
    matches = matches.filter("rank = 0 OR NOT (left_tied OR right_tied)").select(
        *_RESULT
    )
    large_group_matches = run_concurrently(
        spark,
        lambda: _match_large_position_groups(
            *ranked_dfs, backward, radius_arcsec, SIDES
        ),
        lambda: _match_large_position_groups(
            *ranked_dfs[::-1], forward, radius_arcsec, SIDES[::-1]
        ),
    )
    matches = materialize(
        union_all(
            [matches, *(df for df in large_group_matches if df is not None)]
        ).dropDuplicates(id_cols)
    )
    left, right = (
        rows.join(
            nearest_df.selectExpr(f"{side}_ra AS ra", f"{side}_decl AS decl"),
            ["ra", "decl"],
            "left_semi",
        )
        .join(matches.selectExpr(f"{side}_row_id AS row_id"), "row_id", "left_anti")
        .drop("rank")
        for side, rows, nearest_df in zip(SIDES, ranked_dfs, nearest_dfs)
    )
    return matches, left, right


def _match_large_position_groups(
    rows: DataFrame,
    other_rows: DataFrame,
    reverse_nearest: DataFrame,
    radius_arcsec: float,
    names: Sequence[str],
) -> DataFrame | None:
    """Match the rows of each large position group to its nearest candidates in rank order.

    Matching stops at the first candidate that could match elsewhere. A candidate whose unique nearest
    neighbour is this group stays unmatched until the group reaches it.
    """
    side, other_side = names
    large_groups = rows.filter(f"rank = {_SHORT_QUEUE}").drop("rank")
    if large_groups.isEmpty():
        return None
    position_cols, other_position_cols = (
        [f"{name}_ra", f"{name}_decl"] for name in names
    )
    candidates = materialize(
        pairs_within(large_groups, other_rows.drop("rank"), radius_arcsec, names).drop(
            f"{side}_row_id"
        )
    )
    candidates = with_rank(
        candidates, position_cols, ["sep_arcsec", f"{other_side}_row_id"]
    )
    unique_nearest = reverse_nearest.filter(f"NOT {other_side}_tied").select(
        *position_cols, *other_position_cols
    )
    ambiguous = lookup_join(
        candidates, unique_nearest, [*position_cols, *other_position_cols], "left_anti"
    )
    cutoffs = ambiguous.groupBy(*position_cols).agg(expr("min(rank) AS stop"))
    eligible = lookup_join(candidates, cutoffs, position_cols, "left").filter(
        "stop IS NULL OR rank < stop"
    )
    return eligible.join(
        prefix_columns(rows, side).withColumnRenamed(f"{side}_rank", "rank"),
        [*position_cols, "rank"],
    ).select(*_RESULT)


def _rank_within_position(
    rows: DataFrame, other_rows: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Add each row's ``rank`` among the rows at the same position.

    A large group is truncated to its number of candidates, since the remaining rows can never be matched.
    """
    ranked = materialize(
        with_rank(rows.filter(is_valid_position()), ["ra", "decl"], ["row_id"])
    )
    large_groups = ranked.filter(f"rank = 0 AND n_ranked > {_SHORT_QUEUE}")
    if not large_groups.isEmpty():
        candidate_counts = count_pairs_by_ring(
            large_groups, other_rows, [radius_arcsec], by=["ra", "decl"]
        )
        ranked = lookup_join(ranked, candidate_counts, ["ra", "decl"], "left")
        ranked = materialize(
            ranked.filter(f"n_ranked <= {_SHORT_QUEUE} OR rank < n_pairs")
        )
    return ranked.select("row_id", "ra", "decl", "rank")


def _find_nearest_candidates(
    rows: DataFrame, other_rows: DataFrame, radius_arcsec: float, names: Sequence[str]
) -> DataFrame:
    """Pair the first row of each position group with the nearest one on the other side, and flag distance ties."""
    first_rows, other_first_rows = (
        df.filter("rank = 0").drop("rank") for df in (rows, other_rows)
    )
    next_sep_sql = (
        f"lead(sep_arcsec) OVER (PARTITION BY {names[0]}_row_id ORDER BY neighbour_no)"
    )
    return materialize(
        nearest(first_rows, other_first_rows, radius_arcsec, names, k=2)
        .selectExpr("*", f"{next_sep_sql} <=> sep_arcsec AS {names[0]}_tied")
        .filter("neighbour_no = 1")
    )
