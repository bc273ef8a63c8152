"""Similarity join for sets that share a template, based on their *edits*: the shingles added to or removed from it.

The prefixes of these sets consist of template shingles, so prefix filtering prunes no pairs. However, the symmetric
difference of two sets equals that of their edits, so they match if and only if they share enough edits. Edits are
few and rare, and prefix filtering under multiple orderings works on them as it does on ordinary sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skyweave.llm.arrays import (
    to_binary_column,
    distinct,
    from_binary_column,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from skyweave.llm.prefix_filter import Similarity, sort_keys
from skyweave.llm.tasks import Columns

# ``distance`` counts the listed edits plus the shingles that are unique to the document.
EDIT_COLUMNS = "n_shingles bigint, distance bigint, edits binary, edit_grades binary"


def compute_edits(sets: pa.RecordBatch, template: pa.RecordBatch) -> Columns:
    """Compute ``EDIT_COLUMNS`` for each set, relative to the shared shingles of the single set in ``template``."""
    (shingles, offsets), (template_shingles, _) = (
        from_binary_column(rows["shingles"], np.uint64) for rows in (sets, template)
    )
    grades, template_grades = (
        from_binary_column(rows["grades"], np.uint8)[0] for rows in (sets, template)
    )
    set_indices = parent_indices(offsets)
    positions = np.minimum(
        template_shingles.searchsorted(shingles), len(template_shingles) - 1
    )
    is_added = template_shingles[positions] != shingles
    is_removed = np.ones((len(sets), len(template_shingles)), bool)
    is_removed[set_indices[~is_added], positions[~is_added]] = False
    removal_set_indices, removal_positions = is_removed.nonzero()
    edit_set_indices = np.concatenate([set_indices[is_added], removal_set_indices])
    order = np.argsort(edit_set_indices, kind="stable")
    n_edits = np.bincount(edit_set_indices, minlength=len(sets))
    # Invert the grades of removals: the more frequent a shingle is, the less often it is missing.
    edit_grades = np.concatenate(
        [grades[is_added], template_grades.max() - template_grades[removal_positions]]
    )
    return {
        "n_shingles": sets["n_shingles"],
        "distance": n_edits + sets["n_shingles"].to_numpy() - np.diff(offsets),
        "edits": to_binary_column(
            np.concatenate([shingles[is_added], template_shingles[removal_positions]])[
                order
            ],
            lengths_to_offsets(n_edits),
        ),
        "edit_grades": to_binary_column(
            edit_grades[order], lengths_to_offsets(n_edits)
        ),
    }


class EditedSets:
    """A batch of ``EDIT_COLUMNS`` rows that share the same template."""

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        self._sizes = rows["n_shingles"].to_numpy()
        self._distances = rows["distance"].to_numpy()
        self._similarity, self._excesses = similarity, similarity.excesses(
            self._sizes, self._distances
        )
        edits, self._offsets = from_binary_column(rows["edits"], np.uint64)
        grades, _ = from_binary_column(rows["edit_grades"], np.uint8)
        (unique_indices, self._tokens), self._n_edits = distinct(edits), np.diff(
            self._offsets
        )
        self._marked = np.zeros(len(unique_indices), bool)
        # Each pair is probed from the set with the lower excess, which allows a shorter probe prefix.
        probe_lengths, index_lengths = (
            self._n_edits
            + 1
            - similarity.least_common_edits(self._excesses + other_excess)
            for other_excess in (self._excesses, self._excesses.min())
        )
        self._indices = [
            _PrefixIndex(
                self._tokens,
                sort_keys(edits, grades, order),
                self._offsets,
                probe_lengths,
                index_lengths,
            )
            for order in range(similarity.n_orders)
        ]
        self._seekers = np.flatnonzero(np.minimum(probe_lengths, self._n_edits) > 0)

    def links(
        self, left: np.ndarray, right: np.ndarray, connected: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield enough links, with their similarity, to connect every ``left`` set to each matching ``right`` set.

        ``left`` and ``right`` must be identical or disjoint. Sets marked as ``connected`` need no link to each other.
        """
        components = np.where(connected, -1, np.arange(len(connected)))
        side_flags = np.zeros(len(connected), np.int8)
        side_flags[left] |= 1
        side_flags[right] |= 2
        # If two sets match without sharing an edit, both also match the set with the lowest excess.
        yield from self._verified(
            self._excesses.argmin(), np.arange(len(components)), components
        )
        for probe in self._seekers:
            candidates = self._indices[0].met_by(probe)
            candidates = candidates[
                (self._excesses[candidates] >= self._excesses[probe])
                & (side_flags[candidates] | side_flags[probe] == 3)
            ]
            for index in self._indices[1:]:
                candidates = index.among(candidates, probe)
            yield from self._verified(probe, candidates, components)

    def _verified(
        self, probe: int, candidates: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield verified links from ``probe`` to candidates in other components, merging ``components`` in place."""
        if not len(
            candidates := candidates[components[candidates] != components[probe]]
        ):
            return
        probe_tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        lengths = self._n_edits[candidates]
        self._marked[probe_tokens] = True
        overlaps = reduce_lists(
            self._marked[
                self._tokens[concat_ranges(self._offsets[candidates], lengths)]
            ],
            lengths_to_offsets(lengths),
        )
        self._marked[probe_tokens] = False
        is_match = overlaps >= self._similarity.least_common_edits(
            self._excesses[probe] + self._excesses[candidates]
        )
        for candidate, overlap in zip(candidates[is_match], overlaps[is_match]):
            if components[candidate] != components[probe]:
                distance = self._distances[[probe, candidate]].sum() - 2 * overlap
                total_size = self._sizes[[probe, candidate]].sum()
                yield probe, candidate, (total_size - distance) / (
                    total_size + distance
                )
                components[components == components[candidate]] = components[probe]


class _PrefixIndex:
    """An inverted index of set prefixes under one token ordering.

    Each set is indexed by its first ``index_lengths`` tokens and probes with its first ``probe_lengths`` tokens.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        keys: np.ndarray,
        offsets: np.ndarray,
        probe_lengths: np.ndarray,
        index_lengths: np.ndarray,
    ):
        set_indices = parent_indices(offsets)
        self._tokens = tokens[np.lexsort((tokens, keys, set_indices))]
        self._starts = offsets[:-1]
        self._stops = np.minimum(self._starts + probe_lengths, offsets[1:])
        postings = np.flatnonzero(
            np.arange(len(tokens)) < (self._starts + index_lengths)[set_indices]
        )
        postings = postings[np.argsort(self._tokens[postings], kind="stable")]
        self._holders = set_indices[postings]
        self._met = np.zeros(len(probe_lengths), bool)
        self._bounds = self._tokens[postings].searchsorted(
            np.arange(tokens.max(initial=0) + 2)
        )

    def met_by(self, probe: int) -> np.ndarray:
        """Return the sets whose prefixes overlap the probe's, once per shared token. Its prefix must be non-empty."""
        prefix = self._tokens[self._starts[probe] : self._stops[probe]]
        return np.concatenate(
            [
                self._holders[self._bounds[token] : self._bounds[token + 1]]
                for token in prefix
            ]
        )

    def among(self, candidates: np.ndarray, probe: int) -> np.ndarray:
        """Filter ``candidates`` to the sets that :meth:`met_by` returns for ``probe``."""
        if len(candidates):
            self._met[hits := self.met_by(probe)] = True
            candidates = candidates[self._met[candidates]]
            self._met[hits] = False
        return candidates
