"""Static range asymmetric numeral system (rANS) codec for integer symbols, with interleaved lanes.

Based on Duda (2013) and Giesen (2014). Symbol ``i`` of a block is assigned to lane ``i % lanes``. Each lane has a
64-bit state. All lanes advance in lockstep and share one stream of 32-bit words. Block layout (little-endian):

======================  ================================================================================
header                  ``RANS``, number of symbols (8 bytes), lanes, steps per segment, table checksum
checkpoint per segment  stream offset (8 bytes), CRC-32 of the segment's symbols, each lane's state
stream                  32-bit words
trailer                 CRC-32 of all preceding bytes
======================  ================================================================================

Decoding a block requires only the shared frequency table, and each segment can be decoded independently.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

LANES = 1024
SEGMENT_STEPS = 512

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sQIII")
_TRAILER = struct.Struct("<I")
_LOWEST_STATE = 1 << 31
_MIN_STEPS = 256


class CorruptBlock(ValueError):
    """Raised when a block fails checksum validation or does not match the frequency table."""


class FrequencyTable:
    """Symbol frequencies that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray | list[int]):
        self.frequencies = np.asarray(frequencies, "<i8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts to a total of at least 16x the alphabet size, with at least one slot per observed symbol."""
        total = 16 << len(counts).bit_length()
        present = counts > 0
        frequencies = present + (
            counts / max(counts.sum(), 1) * (total - present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        """Lookup table mapping each of the ``2 ** bits`` slots to its symbol."""
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies)


def encode_block(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode symbols into a block. Every symbol must have a nonzero frequency in ``table``.

    Short blocks use fewer lanes, since each lane adds 8 bytes per segment.
    """
    n_lanes = min(LANES, 1 + len(symbols) // _MIN_STEPS)
    segment_size = n_lanes * SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(symbols) // segment_size), _checkpoint_type(n_lanes))
    states = np.full(n_lanes, _LOWEST_STATE)
    emitted = []
    n_words = 0
    # rANS is last-in, first-out, so encode in reverse to let the decoder read forwards.
    for segment_idx in reversed(range(len(checkpoints))):
        segment = symbols[segment_idx * segment_size : (segment_idx + 1) * segment_size]
        frequencies = table.frequencies.take(segment)
        starts = table.starts.take(segment)
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")
        for offset in reversed(range(0, len(segment), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            state = states[: len(frequency)]
            (renorm_lanes,) = (state >> 63 - table.bits >= frequency).nonzero()
            emitted.append(renorm_states := state[renorm_lanes])
            state[renorm_lanes] = renorm_states >> 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << table.bits) + remainder + starts[offset : offset + n_lanes]
            )
            n_words += len(renorm_lanes)
        checkpoints[segment_idx] = n_words, zlib.crc32(segment.astype("<u4")), states
    checkpoints["place"] = n_words - checkpoints["place"]
    stream = np.concatenate(emitted[::-1]).astype("<u4").tobytes() if emitted else b""
    body = (
        _HEADER.pack(_MAGIC, len(symbols), n_lanes, SEGMENT_STEPS, table.checksum)
        + checkpoints.tobytes()
        + stream
    )
    return body + _TRAILER.pack(zlib.crc32(body))


class Block:
    """An encoded block whose checksum has been verified."""

    def __init__(self, data: bytes, table: FrequencyTable):
        body = memoryview(data)[: -_TRAILER.size]
        if len(body) < _HEADER.size or data[-_TRAILER.size :] != _TRAILER.pack(
            zlib.crc32(body)
        ):
            raise CorruptBlock("the block's checksum is wrong")
        magic, self.n_symbols, self._lanes, steps, table_checksum = _HEADER.unpack_from(
            body
        )
        if (magic, table_checksum) != (_MAGIC, table.checksum):
            raise CorruptBlock("the block was not written with this frequency table")
        self._table, self._span = table, self._lanes * steps
        n_segments = -(-self.n_symbols // self._span)
        self._checkpoints = np.frombuffer(
            body, _checkpoint_type(self._lanes), n_segments, _HEADER.size
        )
        self._stream = np.frombuffer(
            body[_HEADER.size + self._checkpoints.nbytes :], "<u4"
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the symbols in ``[start, stop)``, decoding only the segments that overlap the range."""
        stop = self.n_symbols if stop is None else stop
        first = start // self._span
        segments = [
            self._segment(segment_idx)
            for segment_idx in range(first, -(-stop // self._span))
        ]
        return np.concatenate([np.empty(0, "<u4"), *segments])[
            start - first * self._span : stop - first * self._span
        ]

    def _segment(self, number: int) -> np.ndarray:
        table = self._table
        checkpoint = self._checkpoints[number]
        read_pos = int(checkpoint["place"])
        states = checkpoint["states"].astype(np.int64)
        symbols = np.empty(min(self._span, self.n_symbols - number * self._span), "<u4")
        for offset in range(0, len(symbols), self._lanes):
            states = states[: len(symbols) - offset]
            slots = states & (1 << table.bits) - 1
            symbols[offset : offset + self._lanes] = decoded = table.symbol_of_slot[
                slots
            ].astype(np.intp)
            states = (
                table.frequencies[decoded] * (states >> table.bits)
                + slots
                - table.starts[decoded]
            )
            (renorm_lanes,) = (states < _LOWEST_STATE).nonzero()
            states[renorm_lanes] = (
                states[renorm_lanes] << 32
                | self._stream[read_pos : read_pos + len(renorm_lanes)]
            )
            read_pos += len(renorm_lanes)
        if zlib.crc32(symbols) != checkpoint["checksum"]:
            raise CorruptBlock(f"segment {number} does not decode to what was written")
        return symbols


def _checkpoint_type(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<i8"), ("checksum", "<u4"), ("states", "<i8", (n_lanes,))]
    )
