"""Word tokenization for batches of texts, and 64-bit fingerprints of words and word sequences."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from skyweave.llm.arrays import lengths_to_offsets, parent_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes unsigned 64-bit integers uniformly."""
    values = (values ^ values >> 30) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of fingerprints or small integers into one fingerprint."""
    return mix64(left.astype(np.uint64, copy=False) * _GOLDEN + right)


def span_fingerprints(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the fingerprint of each byte span. ``data`` must have eight bytes of padding after the last span."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = combine_fingerprints(
        lengths + 1, windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = combine_fingerprints(
            hashes[pending],
            windows[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)],
        )
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words:
    """A tokenized batch of texts, with words stored as byte spans ``starts`` to ``ends`` of the UTF-8 buffer ``data``.

    Text ``i`` begins at byte ``text_starts[i]`` and contains the words ``offsets[i]`` to ``offsets[i + 1]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, separators: bytes = WHITESPACE
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([b"", *encoded, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """The fingerprint of each word."""
        return span_fingerprints(self.data, self.starts, self.ends)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.offsets)

    def stems(self, n_characters: int) -> np.ndarray:
        """Return the fingerprint of each word's prefix, which differs from that of an identical whole word."""
        char_starts = self.characters_before(self.starts)
        continuation_char_offsets = self._continuations - np.arange(
            len(self._continuations)
        )
        ends = (
            char_starts
            + n_characters
            + np.searchsorted(
                continuation_char_offsets, char_starts + n_characters, "right"
            )
        )
        return ~span_fingerprints(self.data, self.starts, np.minimum(ends, self.ends))

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of words ``first`` and the ends of words ``last`` as code point offsets in their text."""
        text_offsets = self.characters_before(self.text_starts)[
            self.text_numbers[first]
        ]
        return (
            self.characters_before(self.starts[first]) - text_offsets,
            self.characters_before(self.ends[last]) - text_offsets,
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end].decode(errors="replace") for start, end in spans]

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)
