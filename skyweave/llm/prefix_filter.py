"""Shingling, prefix filtering under multiple global orderings, and the exact similarity join of two tiles of sets.

Under any global token ordering, two sets with Jaccard similarity of at least ``t`` share a token among the first
``|x| - ceil(t |x|) + 1`` of each. Every additional ordering is therefore another lossless filter (Rong et al., 2013).
All orderings used here sort rare shingles first; they differ in frequency granularity and tie-breaking.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from skyweave.llm.arrays import (
    to_binary_column,
    distinct,
    from_binary_column,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    count_pairs,
)
from skyweave.llm.counting import KeyCounts
from skyweave.llm.tasks import Columns
from skyweave.llm.words import Words, combine_fingerprints, mix64

SET_COLUMNS = "n_shingles bigint, set_id binary, family bigint, typicality double, shingles binary, grades binary"

# A shingle's grade is its log2 document frequency, quantised to this many buckets per doubling.
_GRADES_PER_DOUBLING = 4


@dataclass(frozen=True)
class Similarity:
    """Match criteria: Jaccard similarity of at least ``threshold`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.n_orders < 1:
            raise ValueError(
                f"the threshold must be in (0, 1] and the counts positive: {self}"
            )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix lengths that guarantee matching sets share a prefix token."""
        num, denom = self._ratio
        return sizes * (denom - num) // denom + 1

    def least_overlaps(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size for two sets to match, given the sum of their sizes."""
        num, denom = self._ratio
        return -(-size_sums * num // (num + denom))

    def excesses(self, sizes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return each set's distance from a template minus its share of the allowed distance, scaled to integers."""
        num, denom = self._ratio
        return distances * (num + denom) - sizes * (denom - num)

    def least_common_edits(self, excess_sums: np.ndarray) -> np.ndarray:
        """Return the minimum number of template edits two sets must share to match, given their summed excesses."""
        return -(-excess_sums // (2 * sum(self._ratio)))

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class ShingledBlock:
    """Fingerprinted shingle sets for a block of texts. A text shorter than the shingle size yields one shingle."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        words = Words(texts, lower=True)
        positions = np.arange(len(words))
        shingles = words.fingerprints
        remaining = words.offsets[1:][words.text_numbers] - positions
        for step in range(1, similarity.shingle_words):
            shingles = np.where(
                remaining > step,
                combine_fingerprints(shingles, np.roll(words.fingerprints, -step)),
                shingles,
            )
        is_start = (remaining >= similarity.shingle_words) | (
            positions == words.offsets[words.text_numbers]
        )
        shingles = shingles[is_start]
        unique_idx, shingle_ids = distinct(shingles)
        text_ids, self._members, _ = count_pairs(
            words.text_numbers[is_start], shingle_ids
        )
        self._offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        self._similarity = similarity
        self.tallies = [KeyCounts(shingles[unique_idx], np.bincount(self._members))]

    def describe(self, doc_frequencies: np.ndarray) -> Columns:
        """Compute ``SET_COLUMNS`` for each text from the corpus-wide document frequency of each shingle.

        Shingles unique to one document sort first in every ordering and never match, so they are counted but not
        stored. A set whose prefix contains only such shingles cannot match, so only its size is populated.
        """
        sizes = np.diff(self._offsets)
        is_shared = doc_frequencies[self._members] > 1
        n_shared = reduce_lists(is_shared, self._offsets)
        can_match = (n_shared > 0) & (
            sizes - n_shared < self._similarity.prefix_lengths(sizes)
        )
        members = self._members[is_shared & np.repeat(can_match, sizes)]
        offsets = lengths_to_offsets(n_shared * can_match)
        shingles = self.tallies[0].keys[members]
        grades = (
            np.log2(doc_frequencies[members]) * _GRADES_PER_DOUBLING + 0.5
        ).astype(np.uint8)
        set_ids = [None] * len(sizes)
        families = [None] * len(sizes)
        for i in np.flatnonzero(can_match):
            span = slice(offsets[i], offsets[i + 1])
            full_set = self.tallies[0].keys[
                self._members[self._offsets[i] : self._offsets[i + 1]]
            ]
            set_ids[i], families[i] = xxhash.xxh3_128_digest(full_set), _family(
                shingles[span], grades[span]
            )
        return {
            "n_shingles": sizes,
            "set_id": set_ids,
            "family": families,
            "typicality": reduce_lists(grades, offsets) / np.maximum(sizes, 1),
            "shingles": to_binary_column(shingles, offsets),
            "grades": to_binary_column(grades, offsets),
        }


def _family(shingles: np.ndarray, grades: np.ndarray) -> int:
    """Return a locality key that near-duplicates tend to share. It affects data placement only, never matching.

    The key is a MinHash weighted towards the set's median frequency, so rare edits and boilerplate do not dominate.
    """
    deviations = (
        np.abs(grades.astype(np.int64) - np.sort(grades)[len(grades) // 2])
        // _GRADES_PER_DOUBLING
    )
    return int(
        shingles.view(np.int64)[
            np.ldexp(mix64(shingles).astype(np.float64), deviations).argmin()
        ]
    )


def sort_keys(tokens: np.ndarray, grades: np.ndarray, order: int) -> np.ndarray:
    """Return each token's sort key under the given global ordering."""
    coarse_grades = (grades // (1 + order * _GRADES_PER_DOUBLING)).astype(np.uint64)
    return coarse_grades << 56 | combine_fingerprints(tokens, np.uint64(order)) >> 8


class ShingleSets:
    """A batch of ``SET_COLUMNS`` rows that are eligible for matching."""

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        self.sizes = rows["n_shingles"].to_numpy()
        self._similarity = similarity
        self._shingles, self._offsets = from_binary_column(rows["shingles"], np.uint64)
        self._grades, _ = from_binary_column(rows["grades"], np.uint8)

    def prefixes(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort keys of the shared shingles in each set's prefix under ``order``, and the list offsets."""
        keys = sort_keys(self._shingles, self._grades, order)
        lengths = self._similarity.prefix_lengths(self.sizes) - (
            self.sizes - np.diff(self._offsets)
        )
        spans = zip(pairwise(self._offsets), lengths)
        prefixes = [
            np.partition(keys[start:stop], length - 1)[:length]
            for (start, stop), length in spans
        ]
        return np.concatenate(prefixes), lengths_to_offsets(lengths)

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a ``left`` x ``right`` mask of pairs that pass the size filter and every ordering's prefix filter."""
        n_shared = np.diff(self._offsets)
        min_overlaps = self._similarity.least_overlaps(
            self.sizes[left, None] + self.sizes[right]
        )
        mask = np.minimum(n_shared[left, None], n_shared[right]) >= min_overlaps
        for order in range(self._similarity.n_orders):
            keys, offsets = self.prefixes(order)
            (unique_idx, tokens), lengths = distinct(keys), np.diff(offsets)
            # Bitmap index from each prefix token to the left sets containing it; each right set ORs its tokens' bitmaps.
            bitmaps = np.zeros((len(unique_idx), -(-len(left) // 64)), "<u8")
            bit_idx = parent_indices(lengths_to_offsets(lengths[left])).astype(
                np.uint64
            )
            np.bitwise_or.at(
                bitmaps,
                (tokens[concat_ranges(offsets[left], lengths[left])], bit_idx // 64),
                1 << bit_idx % 64,
            )
            gathered = bitmaps[tokens[concat_ranges(offsets[right], lengths[right])]]
            hits = np.bitwise_or.reduceat(
                gathered, lengths_to_offsets(lengths[right])[:-1]
            ).view(np.uint8)
            mask &= (
                np.unpackbits(hits, axis=1, count=len(left), bitorder="little")
                .view(bool)
                .T
            )
        return mask

    def links(
        self, left: np.ndarray, right: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Verify candidate pairs and yield each match as (lower index, higher index, Jaccard similarity).

        With ``spanning``, skip pairs already connected by earlier matches, yielding a spanning forest.
        """
        candidates = self.candidates(left, right) & (left[:, None] < right)
        if not candidates.any():
            return
        (unique_idx, tokens), n_shared = distinct(self._shingles), np.diff(
            self._offsets
        )
        in_source = np.zeros(len(unique_idx), bool)
        components = np.arange(len(self.sizes))
        for source, mask in zip(left, candidates):
            if not len(
                targets := right[mask & (components[right] != components[source])]
            ):
                continue
            source_tokens = tokens[self._offsets[source] : self._offsets[source + 1]]
            in_source[source_tokens] = True
            hits = in_source[
                tokens[concat_ranges(self._offsets[targets], n_shared[targets])]
            ]
            in_source[source_tokens] = False
            overlaps = reduce_lists(hits, lengths_to_offsets(n_shared[targets]))
            size_sums = self.sizes[source] + self.sizes[targets]
            is_match = overlaps >= self._similarity.least_overlaps(size_sums)
            for target, jaccard in zip(
                targets[is_match], (overlaps / (size_sums - overlaps))[is_match]
            ):
                if components[target] != components[source]:
                    yield source, target, jaccard
                    if spanning:
                        components[components == components[target]] = components[
                            source
                        ]
