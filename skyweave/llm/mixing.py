"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

A document's sampling rate is its expected number of copies. Among all rates that meet each source's target word count,
those closest in relative entropy to one copy per document are ``min(max_copies, exp(tilt * size))``. The tilts are the
variables of the convex dual, one per source, and are found by Newton's method with one aggregation per step. Rates
are then rounded to integer copy counts.

Only scalars are collected to the driver, so there can be as many sources as documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skyweave.llm.tasks import shuffle_partitions
from skyweave.llm.words import WORD_PATTERN
from skyweave.operators.joins import broadcast_if_small, lookup_join, union_all
from skyweave.operators.ranking import with_rank
from skyweave.sources.scratch import materialize, materialize_and_clean_up

MAX_NEWTON_STEPS = 100
COPIES_PER_RUN = 1 << 14

# A source has converged when its expected word count is within half a word, or this relative tolerance, of its target.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Settings for a mix of ``total_share`` times the corpus word count, with at most ``max_copies`` per document.

    ``weight(source, rank)`` returns a source's weight given its name and the name's zero-based rank in code point
    order, nulls last. Null or negative weights are treated as 0.
    """

    weight: Callable[[Column, Column], Column]
    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through ``weights`` in source rank order."""
    return lambda _, rank: array(*map(lit, weights))[(rank % len(weights)).cast("int")]


def named_weights(
    weights: dict[str, float], default: float = 0.0
) -> Callable[[Column, Column], Column]:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    weight_map = create_map(
        *(
            lit(part)
            for name, weight in weights.items()
            for part in (name, float(weight))
        )
    )
    return lambda source, _: coalesce(try_element_at(weight_map, source), lit(default))


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``source``, ``text``) to include in the mix.

    The word budget is split across sources by weight. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed. Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``rate`` and ``copies`` (the rate rounded down or up to bring the source's word count close to its target).

    Null sources are grouped as one source. A text that is null or has no words has size 0 and is included once.
    Duplicate rows are planned individually. The result depends on the rows and seed, not on row order or partitioning.
    """
    stratum = struct(isnull("source").alias("unnamed"), "source").alias("stratum")
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(docs.select("doc_id", stratum, size))
    histogram = materialize(
        doc_sizes.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(histogram, mixture)
    n_sources = targets.count()
    tilts = _solve_tilts(histogram, targets, n_sources, mixture.max_copies)

    rates = doc_sizes.join(broadcast_if_small(tilts, n_sources), "stratum").withColumn(
        "rate", _sampling_rate(mixture.max_copies)
    )
    plan = _round_rates(rates, n_sources, mixture.seed)
    return plan.select(
        "doc_id", "stratum.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    row_key = struct("doc_id", "source", xxhash64("text").alias("digest"))
    rows = docs.select(
        struct("*").alias("row"), row_key.alias("doc_id"), "source", "text"
    )

    def count_copies() -> DataFrame:
        totals = (
            plan_mix(rows, mixture)
            .groupBy("doc_id")
            .agg(F.sum("copies").alias("copies"), count("*").alias("n"))
        )
        return totals.filter("copies > 0")

    copy_counts = materialize_and_clean_up(docs.sparkSession, count_copies)
    sampled = rows.select("doc_id", "row").join(
        broadcast_if_small(copy_counts), "doc_id"
    )
    # Deduplicate rows that share a key. The remaining row gets their combined copy count.
    sampled = sampled.filter("n = 1").union(
        _split_copies(sampled.filter("n > 1").dropDuplicates(["doc_id"]))
    )
    return sampled.select("row", F.expr("explode(sequence(1, copies))")).select("row.*")


def _split_copies(sampled: DataFrame) -> DataFrame:
    """Split each row's ``copies`` into chunks of bounded size and repartition them across all tasks."""
    chunks = sampled.withColumn(
        "made", F.expr(f"explode(sequence(0, copies - 1, {COPIES_PER_RUN}))")
    )
    chunks = chunks.repartition(
        shuffle_partitions(sampled.sparkSession), "doc_id", "made"
    )
    return chunks.withColumn(
        "copies", F.expr(f"least(copies - made, {COPIES_PER_RUN})")
    ).drop("made")


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _exact_sum_sql(expr: str) -> str:
    """Return SQL that sums ``expr`` in fixed point, so the result does not depend on row order."""
    return f"double(sum(CAST({expr} AS decimal(38, 9))))"


def _compute_source_targets(histogram: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's total size, document size statistics and ``target`` word count."""
    sources = histogram.groupBy("stratum").agg(
        F.expr("sum(words) AS source_size"),
        F.expr("coalesce(min(nullif(size, 0)), 1) AS smallest"),
        F.expr("greatest(max(size), 1) AS largest"),
        F.expr(
            f"coalesce(try_divide({_exact_sum_sql('double(words) * size')}, sum(words)), 1) AS typical"
        ),
    )
    weight = greatest(
        mixture.weight(col("stratum.source"), col("rank")).cast("double"), lit(0.0)
    )
    sources = materialize(
        with_rank(sources, [], ["stratum"]).withColumn("weight", weight)
    )

    # Water-filling: increase the words per unit of weight until no more sources reach their cap.
    cap = col("source_size") * mixture.max_copies
    scale = 0.0
    prev_n_capped = -1
    while True:
        capped = col("weight") * scale >= cap
        corpus_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(capped),
            F.sum(when(capped, cap)),
            F.sum(when(~capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * scale, cap.cast("double"))
            )
        scale = max(
            scale,
            (mixture.total_share * corpus_words - (capped_words or 0))
            / uncapped_weight,
        )
        prev_n_capped = n_capped


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, n_sources: int, max_copies: int
) -> DataFrame:
    """Find the ``tilt`` that meets each source's target, and the word shortfall (``owed``) after flooring all rates.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal. If a Newton step
    would leave the interval bracketing the solution, the geometric midpoint of that interval is used instead.
    """
    log_ratio = "ln(greatest(coalesce(try_divide(target, source_size), 1), 1e-300))"
    at_bound = f"target <= 0 OR target >= {max_copies} * source_size"
    state = targets.selectExpr(
        "stratum",
        "source_size",
        "target",
        f"{log_ratio} / if({at_bound}, smallest, typical) AS tilt",
        f"least({log_ratio} / smallest, {log_ratio} / largest) AS low",
        f"greatest({log_ratio} / smallest, {log_ratio} / largest) AS high",
    )
    state_columns = state.columns
    for _ in range(MAX_NEWTON_STEPS):
        rates = histogram.join(
            broadcast_if_small(state, n_sources), "stratum"
        ).withColumn("rate", _sampling_rate(max_copies))
        sums = rates.groupBy(*state_columns).agg(
            F.expr(f"{_exact_sum_sql('words * rate')} - target AS gradient"),
            F.expr(
                _exact_sum_sql(f"if(rate < {max_copies}, words * rate * size, 0)")
            ).alias("hessian"),
            F.expr("bigint(round(target)) - sum(words * floor(rate)) AS owed"),
        )
        bracketed = sums.withColumns(
            {
                "balanced": F.expr(
                    f"abs(gradient) <= greatest(0.5, {_TOLERANCE} * target)"
                ),
                "newton": F.expr("tilt - try_divide(gradient, hessian)"),
                "low": F.expr("if(gradient < 0, tilt, low)"),
                "high": F.expr("if(gradient > 0, tilt, high)"),
            }
        )
        next_tilt = (
            "if(newton BETWEEN low AND high, newton, sign(low) * sqrt(low * high))"
        )
        state = materialize(
            bracketed.withColumn("tilt", F.expr(f"if(balanced, tilt, {next_tilt})"))
        )
        if state.filter("NOT balanced").isEmpty():
            return state.select("stratum", "source_size", "target", "tilt", "owed")
    raise ArithmeticError(f"the rates did not converge in {MAX_NEWTON_STEPS} steps")


def _round_rates(rates: DataFrame, n_sources: int, seed: int) -> DataFrame:
    """Add ``copies`` by flooring each rate, then rounding up as many documents as the ``owed`` word budget allows.

    Each source's documents are queued by Pareto sampling priority (Rosen, 1997), so the probability of rounding up is
    approximately the fractional part of the rate. The queue is range-partitioned, so a large source spans many tasks.
    Documents are selected in order until one exceeds the budget, and :func:`_select_top_ups` fills the remaining gap.
    """
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "size", lit(seed)), 12) + 0.5
    ) / 2.0**52
    priority = try_divide(
        uniform * (1 - col("rate") % 1), (1 - uniform) * (col("rate") % 1)
    )
    rates = rates.withColumns(
        {
            "priority": priority,
            "asks": when(priority.isNull(), 0).otherwise(col("size")),
        }
    )
    sort_keys = ["stratum", "priority", "doc_id", "size"]
    queue = materialize(
        rates.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS place",
        )
    )
    queue = _with_remaining_budget(queue)

    top_ups = broadcast_if_small(_select_top_ups(queue, n_sources))
    copies = F.expr(
        "floor(rate) + int(asks > 0 AND left >= 0 OR topped_up IS NOT NULL)"
    )
    return lookup_join(queue, top_ups, ["place"], "left").withColumn("copies", copies)


def _with_remaining_budget(queue: DataFrame) -> DataFrame:
    """Add ``left``: the ``owed`` budget minus the source's running total of ``asks``, including the current row."""
    slices = queue.groupBy("stratum", "slice").agg(F.sum("asks").alias("asks"))
    slice_offset = F.sum("asks").over(
        Window.partitionBy("stratum").orderBy("slice")
    ) - col("asks")
    running_total = F.sum("asks").over(
        Window.partitionBy("stratum", "slice").orderBy("place")
    )
    queue = queue.join(
        slices.select("stratum", "slice", slice_offset.alias("before")),
        ["stratum", "slice"],
    )
    return materialize(
        queue.withColumn("left", col("owed") - col("before") - running_total)
    )


def _get_unallocated(queue: DataFrame, n_sources: int) -> DataFrame:
    """Return each source's queue from its first over-budget document on, with ``owed`` set to the unspent budget."""
    unallocated = queue.filter("asks > 0 AND left < 0")
    budgets = broadcast_if_small(
        unallocated.groupBy("stratum").agg(F.expr("max(left + asks) AS owed")),
        n_sources,
    )
    return lookup_join(
        unallocated.select("stratum", "slice", "place", "asks"), budgets, ["stratum"]
    )


def _select_top_ups(queue: DataFrame, n_sources: int) -> DataFrame:
    """Greedily select, in queue order, the unallocated documents that still fit the budget and return their ``place``.
    Each source's smallest remaining document is also selected if overshooting gets closer to the target.

    Documents that fit the remaining budget are requeued until none are left. Each pass selects at least the first one.
    """
    pending = candidates = materialize(
        _get_unallocated(queue, n_sources).filter("asks < 2 * owed")
    )
    selections = [candidates.select("place").limit(0)]
    while not (pending := pending.filter("asks <= owed")).isEmpty():
        with_budget = _with_remaining_budget(pending)
        selections.append(with_budget.filter("left >= 0").select("place"))
        pending = _get_unallocated(with_budget, n_sources)

    top_ups = union_all(selections).withColumn("topped_up", lit(True))
    flagged = candidates.join(top_ups, "place", "left")
    sources = flagged.groupBy("stratum").agg(
        F.expr("max(owed) - sum(if(topped_up, asks, 0)) AS gap"),
        F.expr("min(if(topped_up, NULL, struct(asks, place))) AS smallest"),
    )
    overshoots = sources.filter("smallest.asks < 2 * gap").selectExpr(
        "smallest.place", "true AS topped_up"
    )
    return materialize(top_ups.union(overshoots))
