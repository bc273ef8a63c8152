"""Reader and writer for tokenized corpora compressed with a static rANS code.

A corpus is a directory containing:

- ``blocks/``: :mod:`skyweave.llm.rans` blocks of whole documents, globally sorted by ascending ``doc_id``.
  Blocks are stored in uncompressed Parquet alongside their ``doc_ids`` and ``lengths``. This works on any storage
  that Spark supports, leaves no orphaned files after task retries, and keeps large files splittable.
- ``manifest.json``, written last: the frequency table shared by all blocks, and each file's starting token offset.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring, xxhash64

from skyweave.llm.arrays import (
    to_binary_column,
    from_binary_column,
    to_list_column,
    lengths_to_offsets,
)
from skyweave.llm.rans import Block, FrequencyTable, encode_block
from skyweave.llm.tasks import (
    Columns,
    OutputSchema,
    iter_chunks,
    column_type,
    map_texts,
    shuffle_partitions,
)
from skyweave.llm.tokens import Vocabulary
from skyweave.sources import files
from skyweave.sources.scratch import materialize, scratch_scope

BLOCK_TOKENS = 1 << 21
MIN_FILE_TOKENS = 1 << 24
MAX_FILE_TOKENS = 1 << 28

_ORDERED_BYTES = 64
# Rows are large here, so row groups are kept small and their size is checked after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenize the documents once, count token frequencies, and write them to a new directory in ``doc_id`` order.

    Null or empty text is stored as just the end-of-document token. Null ``doc_id`` values sort first. Rows with the
    same ``doc_id`` are all kept, sorted by their leading token bytes and then by a hash of all their tokens, and may
    span several files. Empty input produces a corpus with no blocks.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    doc_id_type = column_type(texts, "doc_id")
    token_dtype = np.min_scalar_type(vocabulary.size - 1)

    def tokenize(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "ids": to_binary_column(ids.astype(token_dtype), offsets),
        }

    with scratch_scope(spark):
        tokenized = map_texts(texts, tokenize, f"doc_id {doc_id_type}, ids binary")
        tokenized = tokenized.withColumn("place", monotonically_increasing_id())
        tokenized = materialize(tokenized, compression="zstd", **_SMALL_ROW_GROUPS)
        counts = _count_ids(tokenized, token_dtype, vocabulary.size)
        freq_table = FrequencyTable.from_counts(counts)
        tokens_per_file = min(
            max(counts.sum() / shuffle_partitions(spark), MIN_FILE_TOKENS),
            MAX_FILE_TOKENS,
        )
        n_files = max(1, math.ceil(counts.sum() / tokens_per_file))
        sort_keys = [
            "doc_id",
            substring("ids", 1, _ORDERED_BYTES),
            xxhash64("ids"),
            "place",
        ]
        sorted_docs = (
            tokenized.repartitionByRange(n_files, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("place")
        )
        blocks = _encode(sorted_docs, token_dtype, freq_table)
        blocks.write.options(compression="none", **_SMALL_ROW_GROUPS).parquet(
            f"{path}/blocks"
        )

    written_blocks = spark.read.schema(blocks.schema).parquet(f"{path}/blocks")
    file_totals = dict(written_blocks.groupBy("file").sum("n_tokens").collect())
    file_starts = lengths_to_offsets(
        np.array(
            [
                file_totals.get(file_id, 0)
                for file_id in range(max(file_totals, default=0) + 1)
            ]
        )
    )
    manifest = {
        "end_id": vocabulary.end_id,
        "file_starts": file_starts.tolist(),
        "frequencies": freq_table.frequencies.tolist(),
    }
    files.write_json(spark, f"{path}/manifest.json", manifest)


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a corpus, decoding its blocks in parallel and verifying every checksum.

    Columns: ``doc_id``, ``start`` (token offset within the corpus), ``n_tokens`` and ``ids`` (little-endian uint32).
    If ``id_range`` (inclusive ``doc_id`` bounds) is given, only the segments containing those documents are decoded.
    """
    manifest = files.read_json(spark, f"{path}/manifest.json")
    broadcast_metadata = spark.sparkContext.broadcast(
        (FrequencyTable(manifest["frequencies"]), manifest["file_starts"])
    )
    blocks = spark.read.parquet(f"{path}/blocks")
    if id_range:
        blocks = blocks.filter(
            (col("max_doc_id") >= id_range[0]) & (col("min_doc_id") <= id_range[1])
        )
    output = OutputSchema(
        spark,
        f"doc_id {column_type(blocks, 'min_doc_id')}, start bigint, n_tokens bigint, ids binary",
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq_table, file_starts = broadcast_metadata.value
        for batch in batches:
            for file_id, block_start, doc_ids, lengths, data in zip(*batch.columns):
                first, stop = (
                    _find_row_range(doc_ids.values, *id_range)
                    if id_range
                    else (0, len(doc_ids))
                )
                offsets = lengths_to_offsets(lengths.values.to_numpy())[
                    first : stop + 1
                ]
                ids = Block(data.as_py(), freq_table).decode(offsets[0], offsets[-1])
                yield output.batch(
                    {
                        "doc_id": doc_ids.values[first:stop],
                        "start": file_starts[file_id.as_py()]
                        + block_start.as_py()
                        + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_column(ids, offsets - offsets[0]),
                    }
                )

    return blocks.select("file", "start", "doc_ids", "lengths", "data").mapInArrow(
        decode_partition, output.schema
    )


def _count_ids(tokenized: DataFrame, token_dtype: np.dtype, n_ids: int) -> np.ndarray:
    """Count the occurrences of each token id. Collects at most one row per vocabulary entry to the driver."""
    output = OutputSchema(tokenized.sparkSession, "id bigint, n bigint")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(n_ids, np.int64)
        for chunk in iter_chunks(batches, "ids", BLOCK_TOKENS):
            partition_counts += np.bincount(
                from_binary_column(chunk["ids"], token_dtype)[0], minlength=n_ids
            )
        yield output.batch(
            {
                "id": np.flatnonzero(partition_counts),
                "n": partition_counts[partition_counts > 0],
            }
        )

    counts = np.zeros(n_ids, np.int64)
    for token_id, total in (
        tokenized.select("ids")
        .mapInArrow(count_tokens, output.schema)
        .groupBy("id")
        .sum("n")
        .collect()
    ):
        counts[token_id] = total
    return counts


def _encode(
    sorted_docs: DataFrame, token_dtype: np.dtype, freq_table: FrequencyTable
) -> DataFrame:
    """Encode documents as one row per block. ``file`` is the partition id and ``start`` the token offset within it."""
    doc_id_type = column_type(sorted_docs, "doc_id")
    block_bytes = BLOCK_TOKENS * token_dtype.itemsize
    output = OutputSchema(
        sorted_docs.sparkSession,
        f"""file int, start bigint, n_tokens bigint, min_doc_id {doc_id_type}, max_doc_id {doc_id_type},
        doc_ids array<{doc_id_type}>, lengths array<bigint>, data binary""",
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_start = 0
        for chunk in iter_chunks(batches, "ids", block_bytes):
            ids, offsets = from_binary_column(chunk["ids"], token_dtype)
            list_offsets = np.array([0, len(chunk)])
            yield output.batch(
                {
                    "file": [TaskContext.get().partitionId()],
                    "start": [block_start],
                    "n_tokens": [len(ids)],
                    "min_doc_id": [pc.min(chunk["doc_id"]).as_py()],
                    "max_doc_id": [pc.max(chunk["doc_id"]).as_py()],
                    "doc_ids": to_list_column(chunk["doc_id"], list_offsets),
                    "lengths": to_list_column(np.diff(offsets), list_offsets),
                    "data": [encode_block(ids, freq_table)],
                }
            )
            block_start += len(ids)

    return sorted_docs.mapInArrow(encode_partition, output.schema)


def _find_row_range(doc_ids: pa.Array, low: int, high: int) -> tuple[int, int]:
    non_null_ids = doc_ids.drop_null().to_numpy(zero_copy_only=False)
    return doc_ids.null_count + non_null_ids.searchsorted(
        low
    ), doc_ids.null_count + non_null_ids.searchsorted(high, "right")
