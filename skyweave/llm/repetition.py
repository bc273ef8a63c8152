"""Repetition-based quality filters, computed with a word-level suffix array for each text.

Suffixes that share a prefix are adjacent in the suffix array and form an interval in which the longest common
prefix (LCP) of neighbours is at least that prefix's length. The deepest LCP interval containing a suffix therefore
gives the longest repeat starting at its word. Repeats not contained in an earlier one are maximal, and the union
of their spans is the repeated part of the text. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    size,
    split,
)

from skyweave.llm.arrays import to_list_column, reduce_lists, run_starts
from skyweave.llm.tasks import Columns, column_type, map_texts
from skyweave.llm.words import WORD_PATTERN, Words, combine_fingerprints

SYMBOL_PATTERN = "[#*$%&|<>]"

_METRIC_COLUMNS = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    repeat_chars bigint, longest_repeat bigint, repeat_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Repetition thresholds. A repeat has at least ``min_repeat_words`` words. A text is kept if repeats cover at most
    ``max_covered_fraction`` of the characters in its words and none is longer than ``max_repeat_words``.
    """

    min_repeat_words: int = 5
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 50


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics and flag the documents within ``limits``. Returns one row per input row.

    Output columns:

    - ``doc_id``
    - ``n_words``, ``word_chars``: number of words and their total length in code points
    - ``n_symbols``: number of ``SYMBOL_PATTERN`` matches
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``, ``repeat_chars``: number of words in any occurrence of a repeat (including the first and
      overlapping ones) and their total length in code points
    - ``longest_repeat``: length of the longest repeat, in words
    - ``repeat_spans``: merged spans as code point offsets, end exclusive
    - ``covered_fraction``: fraction of word characters covered by repeats
    - ``kept``: whether the document is within ``limits``

    Null or empty texts have zero counts and are kept, since they contain no repeats. Rows are evaluated
    independently, so duplicate rows and null ids do not affect the metrics.
    """
    texts = docs.select(
        "doc_id",
        "text",
        coalesce(regexp_count("text", lit(SYMBOL_PATTERN)), lit(0)).alias("n_symbols"),
        _count_duplicate_lines(coalesce("text", lit(""))).alias("n_dup_lines"),
    )

    def compute_metrics(chunk: pa.RecordBatch) -> Columns:
        passthrough = {
            name: chunk[name] for name in ("doc_id", "n_symbols", "n_dup_lines")
        }
        return passthrough | _measure_repeats(
            Words(chunk["text"]), limits.min_repeat_words
        )

    coverage = col("repeat_chars") / greatest("word_chars", lit(1))
    within_limits = (coverage <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_repeat_words
    )
    metrics = map_texts(
        texts,
        compute_metrics,
        f"doc_id {column_type(texts, 'doc_id')}, {_METRIC_COLUMNS}",
    )
    return metrics.withColumns({"covered_fraction": coverage, "kept": within_limits})


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be a unique sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    suffixes = np.argsort(symbols)
    rank = np.empty_like(suffixes)
    slots = np.arange(len(suffixes))
    keys = symbols[suffixes]
    prefix_len = 1
    while True:
        is_run_start = run_starts(keys)
        rank[suffixes[slots]] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
        slots = slots[~(is_run_start & np.append(is_run_start[1:], True))]
        if not len(slots):
            return suffixes
        tied = suffixes[slots]
        keys = rank[tied] * len(suffixes) + rank[tied + prefix_len]
        sort_idx = np.argsort(keys)
        suffixes[slots], keys, prefix_len = (
            tied[sort_idx],
            keys[sort_idx],
            2 * prefix_len,
        )


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffixes``. The last symbol must be the smallest.

    If an adjacent pair is another pair with its first symbol removed, its LCP is reducible: that pair's LCP minus one.
    Only irreducible pairs are compared, which takes O(n log n) steps even if the text is a single repeated word.
    """
    positions = np.arange(len(suffixes))
    previous = np.empty_like(suffixes)
    previous[suffixes] = np.roll(suffixes, 1)
    first_matches = symbols == symbols[previous]
    first_matches[-1] = False
    reducible = np.append(False, first_matches[:-1] & (np.diff(previous) == 1))
    ends = positions.copy()
    pending = np.flatnonzero(first_matches & ~reducible)
    width = 1
    while len(pending):
        current_idx = ends[pending, None] + np.arange(width)
        previous_idx = current_idx + (previous[pending] - pending)[:, None]
        matches = symbols.take(current_idx, mode="clip") == symbols.take(
            previous_idx, mode="clip"
        )
        all_match = matches.all(axis=1)
        ends[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending = pending[all_match]
        width = min(2 * width, 1 + len(suffixes) // (1 + len(pending)))
    return (np.maximum.accumulate(ends) - positions)[suffixes]


def _measure_repeats(words: Words, min_words: int) -> Columns:
    # Salt word fingerprints with the text index so one suffix array covers the batch without cross-text matches.
    symbols = np.append(
        combine_fingerprints(words.text_numbers, words.fingerprints) | 1, np.uint64(0)
    )
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    max_lcp = np.empty_like(suffixes)
    max_lcp[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    repeat_lengths = np.where(max_lcp >= min_words, max_lcp, 0)[:-1]

    positions = np.arange(len(words))
    in_repeat = np.maximum.accumulate(positions + repeat_lengths) > positions
    is_run_start = run_starts(2 * words.text_numbers + in_repeat)
    first = np.flatnonzero(in_repeat & is_run_start)
    last = np.flatnonzero(in_repeat & np.roll(is_run_start, -1))
    spans = pa.StructArray.from_arrays(
        words.character_spans(first, last), ["start", "end"]
    )
    char_counts = words.characters_before(words.ends) - words.characters_before(
        words.starts
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": reduce_lists(char_counts, words.offsets),
        "n_repeat_words": reduce_lists(in_repeat, words.offsets),
        "repeat_chars": reduce_lists(char_counts * in_repeat, words.offsets),
        "longest_repeat": reduce_lists(repeat_lengths, words.offsets, np.maximum),
        "repeat_spans": to_list_column(spans, np.searchsorted(first, words.offsets)),
    }


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return size(lines) - size(array_distinct(lines))
