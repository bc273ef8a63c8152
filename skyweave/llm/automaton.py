"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

ROOT = 0
LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Interpolation of each n-gram order with the next lower order: ``P(w|h) = (c(hw) + a P(w|h')) / (c(h) + a)``.

    ``h'`` is the history without its first word. The weight ``a = strength * c(h) ** exponent`` uses Heaps' law to
    approximate the number of distinct words that follow ``h``. This is a form of Witten-Bell smoothing that requires
    only n-gram counts, and the conditional probabilities for each history sum to 1.
    """

    strength: float = 8.0
    exponent: float = 0.75

    def lower_order_weight(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the interpolation weight ``a`` for the given history counts."""
        return self.strength * np.maximum(history_counts, 1) ** self.exponent


class NgramLevel(NamedTuple):
    """The n-grams of a single order n > 1. Stores the (n-1)-gram indices of each n-gram's history (last word removed)
    and suffix (first word removed), and the id of its last word."""

    histories: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray


class BackoffAutomaton:
    """An automaton with one state per history and one arc per n-gram seen in training, with log10 weights.

    A state with no arc for the next word backs off along its failure arc to the next shorter history. The root has an
    arc for every word. The ``boundary`` word ends a text and transitions to the start state for the next text.
    """

    def __init__(
        self,
        unigram_probabilities: np.ndarray,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        boundary: int,
        smoothing: Smoothing,
    ):
        self._n_words = len(unigram_probabilities)
        self._boundary = boundary
        self._memory = len(levels)
        arcs = []
        failure_arcs = [([ROOT], [0.0])]
        n_states = 1
        # For each n-gram of the current order: ``sources`` is the state of its history, ``fallbacks`` is the state of
        # its longest proper suffix that has a state, and ``targets`` is the destination state of its arc.
        words = np.arange(self._n_words)
        count = counts[0]
        probability = unigram_probabilities
        seen = words
        sources = np.full(self._n_words, ROOT)
        fallbacks = np.full(self._n_words, ROOT)
        for level, level_counts in zip(levels, counts[1:]):
            # The context resets at a boundary, so an n-gram ending in one gets a state only if it is a unigram.
            states = np.flatnonzero((count > 0) & ((words != boundary) | (not arcs)))
            targets = fallbacks.copy()
            targets[states], n_states = n_states + np.arange(
                len(states)
            ), n_states + len(states)
            weight = smoothing.lower_order_weight(count)
            backoff = weight / (count + weight)
            failure_arcs.append((fallbacks[states], np.log10(backoff[states])))
            arcs.append(
                (
                    self._labels(sources[seen], words[seen]),
                    targets[seen],
                    np.log10(probability[seen]),
                )
            )

            histories, suffixes, words = level
            # An n-gram's count cannot exceed that of its history or suffix; capping it corrects most hash collisions.
            ngram_count = np.minimum(
                level_counts, np.minimum(count[histories], count[suffixes])
            )
            probability = (
                ngram_count / (count + weight)[histories]
                + backoff[histories] * probability[suffixes]
            )
            count = ngram_count
            seen = np.flatnonzero(ngram_count)
            sources = targets[histories]
            fallbacks = targets[suffixes]
        arcs.append(
            (
                self._labels(sources[seen], words[seen]),
                fallbacks[seen],
                np.log10(probability[seen]),
            )
        )

        labels, self._arc_targets, self._arc_weights = map(np.concatenate, zip(*arcs))
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )
        self._arcs = pd.Index(labels)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and the log10 probabilities."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(self._labels(states, words[pending]))
            has_arc = arcs >= 0
            next_states[pending[has_arc]] = self._arc_targets[arcs[has_arc]]
            weights[pending[has_arc]] += self._arc_weights[arcs[has_arc]]
            pending = pending[~has_arc]
            states = states[~has_arc]
            weights[pending] += self._failure_weights[states]
            states = self._failure_targets[states]
        return next_states, weights

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in a stream of texts, scored from left to right.

        The stream is split into lanes that are processed in vectorised steps. A state depends only on the last few
        words, so warming up each lane on the preceding words gives exactly the same result as a sequential scan.
        """
        padded = np.pad(
            words,
            (self._memory, -len(words) % LANE_TOKENS),
            constant_values=self._boundary,
        )
        starts = np.arange(0, len(words), LANE_TOKENS)
        states = np.full(len(starts), ROOT)
        weights = np.empty((self._memory + LANE_TOKENS, len(starts)))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(states, padded[starts + offset])
        return weights[self._memory :].T.ravel()[: len(words)]

    def _labels(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * self._n_words + words
