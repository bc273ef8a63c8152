"""Tokenization of full texts using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyweave.llm.arrays import distinct, lengths_to_offsets, concat_ranges
from skyweave.llm.words import Words

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 1 << 22
CACHED_IDS = 1 << 23

_WORDS_PER_STRING = 256
_MARKER = " \x01 "
_SPACING_PROBE = " It's  a test,\tof New York:\n\n1 2.5 \r\n(café)\v- ́e\f. . "


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition with its vocabulary size and end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load ``file`` from ``folder`` (default: ``$TOKENIZER_DIR``). The file only needs to exist on the driver."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(
            encoding="utf-8"
        )
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(definition), size, end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Appends ``end_id`` to each text, but no other special tokens."""
        ids, offsets = _encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Text encoder that caches token ids per word and calls the tokenizer only on cache misses.

    This matches the tokenizer's own output if it splits on whitespace and discards it. Other tokenizers bypass the
    cache and encode full texts. The cache is fixed-size and direct-mapped by fingerprint; a slot collision evicts
    the previous entry.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._whole([_SPACING_PROBE])[0], self._whole(_SPACING_PROBE.split())[0]
        )
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._whole(texts.fill_null("").to_pylist())
        if self._used >= CACHED_IDS:
            self._clear()
        words = Words(texts)
        unique_indices, word_codes = distinct(words.fingerprints)
        keys = words.fingerprints[unique_indices]
        slots = (keys // (2**64 // CACHED_WORDS)).astype(np.int64)
        entries = self._entries.take(slots)
        if len(cache_misses := np.flatnonzero(entries["key"] != keys)):
            ids, lengths = self._one_by_one(words.spelled(unique_indices[cache_misses]))
            entries["key"][cache_misses], entries["length"][cache_misses] = (
                keys[cache_misses],
                lengths,
            )
            entries["start"][cache_misses] = (
                self._store(ids) + lengths_to_offsets(lengths)[:-1]
            )
            self._entries[slots[cache_misses]] = entries[cache_misses]
        lengths = entries["length"].take(word_codes)
        return (
            self._pool[concat_ranges(entries["start"].take(word_codes), lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word token counts. Joining words with a delimiter encodes twice as fast."""
        delimiter_ids, _ = self._whole([_MARKER])
        if len(delimiter_ids) == 1:
            ids, _ = self._whole(
                [
                    _MARKER.join(batch) + _MARKER
                    for batch in batched(words, _WORDS_PER_STRING)
                ]
            )
            if len(word_ends := np.flatnonzero(ids == delimiter_ids)) == len(words):
                return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        ids, offsets = self._whole(words)
        return ids, np.diff(offsets)

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.concatenate([self._pool[:start], ids])
        else:
            self._pool[start : self._used] = ids
        return start

    def _clear(self) -> None:
        self._entries = np.zeros(
            CACHED_WORDS,
            [("key", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._pool, self._used = np.empty(CACHED_IDS, ID_TYPE), 0


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """Return this Python worker's encoder, memoized so that its word cache is reused across tasks."""
    return _Encoder(definition)
