"""Look up corpus-wide n-gram counts for each block of documents.

A table of all n-grams is larger than the corpus, so both a broadcast and a row-level join are too expensive.
Instead, each block sends its distinct fingerprints, sorted and delta-encoded, to range-partitioned shards. Each shard
aggregates them and responds with only the counts, in request order. The responses are then cogrouped with the
block's compressed rows. There are no hot keys, because a block sends each key once, and no task holds more than
one block or one shard.

This shuffles about seven bytes per n-gram. No sender writes to more than ``MAX_FAN_OUT`` addresses, so the message
count scales with corpus size rather than blocks times shards. Beyond that many shards (about 100 GB of text), keys
pass through *relays*, as in tree aggregation: each relay aggregates a wide key range for a subset of the blocks,
queries the next level as a block would, and passes the responses back. A frequent key therefore reaches its shard
once per relay. One level of relays supports 100 TB.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyweave.llm.arrays import (
    to_binary_column,
    distinct,
    from_binary_column,
    from_varint_column,
    lengths_to_offsets,
    to_varint_column,
)
from skyweave.llm.tasks import Columns, OutputSchema, iter_chunks, shuffle_partitions

BLOCK_BYTES = 5 << 20
KEYS_PER_SHARD = 1 << 21
KEYS_PER_TASK = 1 << 22
MAX_FAN_OUT = 1 << 13
FULL_WIDTH = 63

# Number of low bytes in a delta between full-width keys that are effectively random and do not compress.
_NOISE_BYTES = 5
# The shards and relays of a level have non-negative addresses; blocks have negative ones.
_MAIL = "address bigint, sender bigint, content binary, noise binary, counts binary"
_ANSWER = "address bigint, sender bigint, counts binary"


class KeyCounts(NamedTuple):
    """A block's distinct 64-bit fingerprints in ascending order, with their contributions to the corpus counts."""

    keys: np.ndarray
    counts: np.ndarray


class CountedBlock(Protocol):
    """An analysed block, with one :class:`KeyCounts` per :class:`KeySpace`."""

    tallies: Sequence[KeyCounts]


class KeySpace(NamedTuple):
    """A key type: the estimated number of keys in the corpus and the number of leading fingerprint bits to compare."""

    n_keys: int
    bits: int = FULL_WIDTH

    @classmethod
    def with_error(cls, n_keys: int, error_bits: int) -> "KeySpace":
        """Create a key space with just enough bits for a collision rate of one key in ``2 ** error_bits``."""
        return cls(
            n_keys, min(FULL_WIDTH, max(32, int(n_keys).bit_length() + error_bits))
        )


class _ShardRoute(NamedTuple):
    """Routing for one key space: ``fan_out ** depth`` addresses starting at ``first``, on each of ``depth`` levels."""

    bits: int
    first: int
    fan_out: int
    depth: int

    def parcels(self, key_counts: KeyCounts, sender: int, level: int) -> Columns:
        """Build the count requests for a level. Key ranges narrow at each level until each has a single receiver."""
        n_receivers = self.fan_out ** (self.depth - level - 1)
        range_ids, payloads = _encode(
            key_counts, self.bits, self.fan_out ** (level + 1)
        )
        receiver = (
            sender if level else xxhash.xxh3_64_intdigest(str(sender).encode())
        ) % n_receivers
        addresses = self.first + range_ids * n_receivers + receiver
        return {
            "address": addresses,
            "sender": np.full(len(range_ids), sender),
        } | payloads


def map_with_corpus_counts[Block: CountedBlock](
    texts: DataFrame,
    key_spaces: Sequence[KeySpace],
    analyse: Callable[[pa.RecordBatch], Block],
    finalize: Callable[[pa.RecordBatch, Block, list[np.ndarray]], Columns],
    columns: str,
) -> DataFrame:
    """Apply ``finalize(rows, analyse(rows), corpus_counts)`` to blocks of rows that have a ``text`` column.

    ``corpus_counts`` holds one array per key space, with the corpus-wide count of each of the block's keys.
    """
    spark = texts.sparkSession
    block_bytes = BLOCK_BYTES
    routes = _plan_routes(key_spaces, shuffle_partitions(spark))
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        sum(space.n_keys for space in key_spaces) // KEYS_PER_TASK,
    )
    request_output = OutputSchema(spark, _MAIL)
    output = OutputSchema(spark, columns)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, rows in enumerate(iter_chunks(batches, "text", block_bytes)):
            block_address = ~(TaskContext.get().partitionId() << 32 | chunk_index)
            payload = {"content": [_compress(rows)], "noise": [None], "counts": [None]}
            yield request_output.batch(
                {"address": [block_address], "sender": [block_address]} | payload
            )
            for key_counts, route in zip(analyse(rows).tallies, routes):
                yield request_output.batch(
                    route.parcels(key_counts, block_address, level=0)
                )

    def finalize_block(messages: pa.Table, responses: pa.Table) -> pa.Table:
        if _get_address(messages) >= 0:
            return output.table()
        rows = _decompress(messages["content"][0].as_py())
        block = analyse(rows)
        local_counts = [key_counts.counts for key_counts in block.tallies]
        totals = np.split(
            np.concatenate(local_counts) + _decode_response_counts(responses),
            np.cumsum(list(map(len, local_counts)))[:-1],
        )
        return output.table(finalize(rows, block, totals))

    # Sort so that a retried task produces the same blocks. All consumers below reuse this one shuffle.
    requests_df = (
        texts.sortWithinPartitions(*texts.columns)
        .mapInArrow(emit_requests, request_output.schema)
        .repartition(n_tasks, "address")
    )
    responses_df = _lookup_counts(requests_df, routes, n_tasks)
    return (
        requests_df.groupBy("address")
        .cogroup(responses_df.groupBy("address"))
        .applyInArrow(finalize_block, output.schema)
    )


def _plan_routes(key_spaces: Sequence[KeySpace], min_shards: int) -> list[_ShardRoute]:
    """Return routes of the minimum depth that gives every key space enough shards."""
    n_shards, depth = [
        max(min_shards, math.ceil(space.n_keys / KEYS_PER_SHARD))
        for space in key_spaces
    ], 1
    while MAX_FAN_OUT**depth < max(n_shards):
        depth += 1
    fan_outs = [min(math.ceil(count ** (1 / depth)), MAX_FAN_OUT) for count in n_shards]
    starts = lengths_to_offsets(np.array(fan_outs) ** depth).tolist()
    return [
        _ShardRoute(space.bits, start, fan_out, depth)
        for space, start, fan_out in zip(key_spaces, starts, fan_outs)
    ]


def _lookup_counts(
    requests_df: DataFrame, routes: Sequence[_ShardRoute], n_tasks: int, level: int = 0
) -> DataFrame:
    """For each request sent to a level, return the counts of its keys across all other requests."""
    request_output = OutputSchema(requests_df.sparkSession, _MAIL)
    response_output = OutputSchema(requests_df.sparkSession, _ANSWER)

    def forward_requests(messages: pa.Table) -> pa.Table:
        if (address := _get_address(messages)) < 0:
            return request_output.table()
        route = [route for route in routes if route.first <= address][-1]
        keys, counts, _ = _decode(messages)
        unique_indices, key_ids = distinct(keys)
        key_counts = KeyCounts(
            keys[unique_indices] << 64 - route.bits, np.bincount(key_ids, counts)
        )
        return request_output.table(route.parcels(key_counts, address, level + 1))

    def aggregate_counts(messages: pa.Table, responses: pa.Table | None) -> pa.Table:
        if _get_address(messages) < 0:
            return response_output.table()
        keys, counts, offsets = _decode(messages)
        # Responses arrive in key order. A shard receives no responses, so it can skip the sort.
        key_ids, remote_counts = (
            (pd.factorize(keys)[0], 0)
            if responses is None
            else (distinct(keys)[1], _decode_response_counts(responses))
        )
        other_counts = _compress_lists(
            (np.bincount(key_ids, counts) + remote_counts)[key_ids] - counts, offsets
        )
        return response_output.table(
            {
                "address": messages["sender"],
                "sender": messages["address"],
                "counts": other_counts,
            }
        )

    grouped_requests = requests_df.groupBy("address")
    if level + 1 == routes[0].depth:
        return grouped_requests.applyInArrow(
            lambda messages: aggregate_counts(messages, None), response_output.schema
        )
    forwarded_df = grouped_requests.applyInArrow(
        forward_requests, request_output.schema
    ).repartition(n_tasks, "address")
    responses_df = _lookup_counts(forwarded_df, routes, n_tasks, level + 1)
    return grouped_requests.cogroup(responses_df.groupBy("address")).applyInArrow(
        aggregate_counts, response_output.schema
    )


def _get_address(messages: pa.Table) -> int:
    return messages["address"][0].as_py()


def _decode_response_counts(responses: pa.Table) -> np.ndarray:
    """Decode the response counts in the order their keys were requested."""
    return _decompress_lists(responses.sort_by("sender")["counts"])[0].view(np.int64)


def _encode(
    key_counts: KeyCounts, bits: int, n_shards: int
) -> tuple[np.ndarray, Columns]:
    """Range-partition the keys and return the non-empty shards with their payloads.

    Keys are delta-encoded. Only counts other than 1 are stored, indicated by a flag bit in the delta.
    """
    shards, starts = np.unique(
        (key_counts.keys >> 32) * n_shards >> 32, return_index=True
    )
    offsets = np.append(starts, len(key_counts.keys))
    keys = key_counts.keys >> 64 - bits
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    has_count = key_counts.counts != 1
    noise_width = _NOISE_BYTES * (bits == FULL_WIDTH)
    return shards.astype(np.int64), {
        "content": _compress_lists(deltas >> 8 * noise_width << 1 | has_count, offsets),
        "noise": to_binary_column(
            deltas.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :noise_width].ravel(),
            offsets * noise_width,
        ),
        "counts": to_varint_column(
            key_counts.counts[has_count], lengths_to_offsets(has_count)[offsets]
        ),
    }


def _decode(messages: pa.Table) -> tuple[np.ndarray, ...]:
    delta_lists, noise_lists, count_lists = (
        messages[name].combine_chunks() for name in ("content", "noise", "counts")
    )
    deltas, offsets = _decompress_lists(delta_lists)
    counts = np.ones(len(deltas), np.int64)
    counts[deltas & 1 == 1] = from_varint_column(count_lists)[0]
    deltas >>= 1
    if len(noise := from_binary_column(noise_lists, np.uint8)[0]):
        deltas = (deltas << 8 * _NOISE_BYTES).astype("<u8", copy=False)
        deltas.view(np.uint8).reshape(-1, 8)[:, :_NOISE_BYTES] = noise.reshape(
            -1, _NOISE_BYTES
        )
    keys = np.cumsum(deltas)
    keys -= np.repeat((keys - deltas)[offsets[:-1]], np.diff(offsets))
    return keys, counts, offsets


def _compress_lists(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Varint-encode and compress integer lists. Most values need far less than a varint's one-byte minimum."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(encoded)
        for encoded in to_varint_column(values, offsets).to_pylist()
    ]


def _decompress_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return from_varint_column(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, lists.to_pylist()), pa.binary()
        )
    )


def _compress(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue())


def _decompress(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(content)).read_next_batch()
