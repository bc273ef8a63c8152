"""Pack documents into as few fixed-capacity training sequences as possible, without splitting short documents.

Packing is global. Spark builds a histogram of piece lengths (at most ``capacity`` rows),
:mod:`skyweave.llm.packing_plan` packs it, and each piece is matched to the plan by its length and its rank among
pieces of that length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skyweave.llm.arrays import to_binary_column, lengths_to_offsets, parent_indices
from skyweave.llm.packing_plan import PRICING_ROUNDS, PlacementRun, plan_packing
from skyweave.llm.tasks import Columns, column_type, map_texts, shuffle_partitions
from skyweave.llm.tokens import Vocabulary
from skyweave.operators.joins import broadcast_if_small
from skyweave.sources.scratch import materialize

HEAP_ROWS = 1 << 14


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full-length pieces and a remainder.

    Columns: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text yields one piece containing only the end token. Duplicate
    rows each produce their own pieces.
    """
    texts = docs.select("doc_id", "text")

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(batch["text"])
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        bounds = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "ids": to_binary_column(ids, bounds),
        }

    schema = f"doc_id {column_type(texts, 'doc_id')}, piece int, start bigint, length bigint, ids binary"
    return map_texts(texts, split_batch, schema)


def pack(
    pieces: DataFrame,
    capacity: int,
    id_columns: Sequence[str] = ("doc_id", "piece"),
    n_groups: int = 512,
    large_threshold: float = 0.25,
    pricing_rounds: int = PRICING_ROUNDS,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and contiguous ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows longer than ``large_threshold * capacity`` are rounded up in ``n_groups`` groups and packed by a linear
    programme; the rest fill the gaps using best-fit. Rows of equal length are ordered by a hash of ``id_columns``,
    so results are deterministic and each sequence mixes documents from across the input. Duplicate rows are each
    packed. All columns are preserved and shuffled once; existing ``sequence_id`` and ``offset`` columns are replaced.

    Column generation runs for up to ``pricing_rounds`` rounds. Fewer rounds may use more sequences but never drop rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    items = pieces.select(
        struct("*").alias("row"), "length", xxhash64(*id_columns).alias("lot")
    )
    items = _with_hash_slices(
        materialize(
            items.withColumn("origin", spark_partition_id()), compression="zstd"
        )
    )
    slice_counts = materialize(items.groupBy("length", "slice").count())

    histogram = dict(slice_counts.groupBy("length").sum("count").collect())
    runs = plan_packing(histogram, capacity, n_groups, large_threshold, pricing_rounds)
    plan = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T),
        names=PlacementRun._fields,
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "lot", *(col("row")[name] for name in id_columns)
    )
    ranked = items.join(
        slice_counts.withColumn("earlier", rank_offset), ["length", "slice"]
    ).select(
        "row",
        "length",
        (col("earlier") + row_number().over(slice_window) - 1).alias("rank"),
    )
    return (
        ranked.join(broadcast(spark.createDataFrame(plan)), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_items")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) div per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences. Returns ``sequence_id``, ``ids``, and the pieces'
    ``doc_ids`` and ``offsets``, which can be used to build attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _with_hash_slices(items: DataFrame) -> DataFrame:
    """Add a ``slice`` partition key so that no single task has to rank all rows of one length.

    Each slice covers part of the hash range. A hot key (a hash with more than ``HEAP_ROWS`` rows) is salted by input
    partition into its own adjacent slices, so it gets the same ranks regardless of input partitioning.
    """
    n_partitions = shuffle_partitions(items.sparkSession)
    hot_keys = (
        items.groupBy("lot")
        .count()
        .filter(col("count") > HEAP_ROWS)
        .selectExpr("lot", "lot AS heap")
    )
    hash_prefix = shiftright("lot", 64 - n_partitions.bit_length()).alias("part")
    salt = when(col("heap").isNotNull(), col("origin") % n_partitions).alias("salt")
    flagged = items.join(broadcast_if_small(materialize(hot_keys)), "lot", "left")
    return flagged.select(
        "row", "length", "lot", struct(hash_prefix, "heap", salt).alias("slice")
    )
