"""Robust mean offsets using iterative sigma clipping."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.numeric import double_sql
from skyweave.operators.joins import lookup_join, union_all
from skyweave.sources.scratch import materialize

OFFSETS_PER_TASK = 1_000_000


def clipped_means(
    offsets: DataFrame, key: str, n_sigma: float = 3.0, min_threshold: float = 0.001
) -> DataFrame:
    """Return ``n_pairs``, ``n_kept`` and the sigma-clipped mean ``east`` and ``north`` offsets per ``key``.

    Each iteration permanently drops offsets that are farther from the mean than both ``n_sigma`` times
    the RMS distance and ``min_threshold``, until none are dropped. Groups of up to ``OFFSETS_PER_TASK`` rows
    run all iterations in one task. Larger groups run each iteration as a distributed aggregation.
    """
    offsets = materialize(offsets.select(key, "east", "north"))
    large_groups = (
        offsets.groupBy(key)
        .agg(expr("count(*) AS n_pairs"))
        .filter(f"n_pairs > {OFFSETS_PER_TASK}")
    )
    large_group_means = []
    if not large_groups.isEmpty():
        large_groups = materialize(large_groups)
        large_group_means = _clip_distributed(
            lookup_join(offsets, large_groups, [key], "left_semi"),
            large_groups,
            key,
            n_sigma,
            min_threshold,
        )
        offsets = offsets.join(large_groups, key, "left_anti")
    schema = f"{key} {dict(offsets.dtypes)[key]}, n_pairs bigint, n_kept bigint, east double, north double"
    small_group_means = offsets.groupBy(key).applyInArrow(
        _make_group_clipper(key, n_sigma, min_threshold), schema
    )
    return union_all([small_group_means, *large_group_means])


def _clip_distributed(
    offsets: DataFrame,
    group_sizes: DataFrame,
    key: str,
    n_sigma: float,
    min_threshold: float,
) -> list[DataFrame]:
    rms_sql = "sqrt(var_pop(east) + var_pop(north))"
    active_groups = group_sizes.selectExpr(key, "n_pairs", "bigint(NULL) AS n_before")
    converged_dfs = []
    while not active_groups.isEmpty():
        group_stats = materialize(
            offsets.groupBy(key)
            .agg(
                expr("count(*) AS n_kept"),
                expr("avg(east) AS mean_east"),
                expr("avg(north) AS mean_north"),
                expr(
                    f"greatest({double_sql(n_sigma)} * {rms_sql}, {double_sql(min_threshold)}) AS allowed"
                ),
            )
            .join(active_groups, key)
        )
        converged_dfs.append(
            group_stats.filter("n_kept = n_before").selectExpr(
                key, "n_pairs", "n_kept", "mean_east AS east", "mean_north AS north"
            )
        )
        unconverged = group_stats.filter("n_kept IS DISTINCT FROM n_before")
        inliers = lookup_join(offsets, unconverged, [key]).filter(
            "hypot(east - mean_east, north - mean_north) <= allowed"
        )
        offsets = materialize(inliers.select(key, "east", "north"))
        active_groups = unconverged.selectExpr(key, "n_pairs", "n_kept AS n_before")
    return converged_dfs


def _make_group_clipper(
    key: str, n_sigma: float, min_threshold: float
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function as a closure, so executors do not need this package installed."""

    def clip_group(group: pa.Table) -> pa.Table:
        inliers = group["east"].to_numpy() + 1j * group["north"].to_numpy()
        while True:
            distance = np.abs(inliers - inliers.mean())
            is_inlier = distance <= max(
                n_sigma * np.sqrt(np.mean(distance**2)), min_threshold
            )
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
        return pa.table(
            {
                key: group[key][:1],
                "n_pairs": [len(group)],
                "n_kept": [len(inliers)],
                "east": [inliers.mean().real],
                "north": [inliers.mean().imag],
            }
        )

    return clip_group
