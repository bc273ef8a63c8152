"""Score documents with an n-gram language model trained on the full training corpus.

The model is unpruned, so it grows with the corpus and stays distributed. Each block of documents looks up the corpus
counts of its own n-grams (:mod:`skyweave.llm.counting`), builds the part of the backoff automaton that is reachable
from its texts (:mod:`skyweave.llm.automaton`), and traverses it once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from skyweave.llm.arrays import distinct, reduce_lists
from skyweave.llm.automaton import BackoffAutomaton, NgramLevel, Smoothing
from skyweave.llm.counting import (
    BLOCK_BYTES,
    KeySpace,
    KeyCounts,
    map_with_corpus_counts,
)
from skyweave.llm.tasks import Columns, column_type, map_texts
from skyweave.llm.words import Words, combine_fingerprints
from skyweave.session import setting

# Fingerprint of the end-of-text token. As the maximum value, it sorts last in a block's vocabulary.
_BOUNDARY = np.iinfo(np.uint64).max


def score_documents(
    docs: DataFrame,
    in_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the rows where ``in_training`` is true, then score every row.

    Texts are tokenized into ASCII-lowercased words followed by one end token. Unigrams use add-one smoothing over
    the training vocabulary plus one unknown word. N-grams of every order are identified by 63-bit fingerprints.

    Columns: ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``unigram_score`` and ``score`` (the text's log10 probability under the unigram model and the full model) and
    ``perplexity``. A null or empty text contains only the end token. Duplicate rows are each counted. A null
    ``in_training`` is treated as false. If there are no training rows, every score is 0.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    texts = docs.select(
        "doc_id", "text", coalesce(in_training, lit(False)).alias("in_training")
    )
    n_tokens, train_tokens, vocabulary_size = _count_tokens(texts)
    key_spaces = [KeySpace(n_tokens)] * order

    def score_block(
        rows: pa.RecordBatch, ngrams: Ngrams, counts: list[np.ndarray]
    ) -> Columns:
        unigram_probs = (counts[0] + 1) / (train_tokens + vocabulary_size + 1)
        automaton = BackoffAutomaton(
            unigram_probs, ngrams.levels, counts, len(unigram_probs) - 1, smoothing
        )
        return {
            "doc_id": rows["doc_id"],
            "in_training": rows["in_training"],
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": reduce_lists((counts[0] > 0)[ngrams.words], ngrams.offsets),
            "train_tokens": np.full(len(rows), train_tokens),
            "unigram_score": reduce_lists(
                np.log10(unigram_probs)[ngrams.words], ngrams.offsets
            ),
            "score": reduce_lists(automaton.traverse(ngrams.words), ngrams.offsets),
        }

    schema = f"""doc_id {column_type(texts, "doc_id")}, in_training boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, unigram_score double, score double"""
    scored = map_with_corpus_counts(
        texts, key_spaces, lambda rows: Ngrams(rows, order), score_block, schema
    )
    return scored.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


def _count_tokens(texts: DataFrame) -> tuple[int, int, int]:
    """Return the total token count, the training token count and the training vocabulary size."""

    def count_block(rows: pa.RecordBatch) -> Columns:
        tokens, _, train_mask = _token_stream(rows)
        keys, counts = np.unique(tokens[train_mask], return_counts=True)
        # Append a row with a null word to hold the count of non-training tokens.
        words = pa.concat_arrays(
            [pa.array(keys.view(np.int64)), pa.nulls(1, pa.int64())]
        )
        return {"word": words, "n": np.append(counts, len(tokens) - 1 - counts.sum())}

    per_word = (
        map_texts(texts, count_block, "word bigint, n bigint", BLOCK_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Clean up the vocabulary's shuffle files immediately to free disk space for the n-gram counts.
    with setting(
        texts.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        totals = per_word.selectExpr(
            "sum(n)", "sum(n) FILTER (WHERE word IS NOT NULL)", "count(word)"
        ).first()
    return tuple(total or 0 for total in totals)


def _token_stream(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens with one leading boundary, the text offsets excluding it, and a mask of training tokens."""
    words = Words(rows["text"], lower=True)
    offsets = words.offsets + np.arange(len(words.offsets))
    train_mask = np.repeat(
        rows["in_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    return (
        np.insert(words.fingerprints, words.offsets, _BOUNDARY),
        offsets,
        np.append(False, train_mask),
    )


class Ngrams:
    """A block's distinct n-grams of every order. A boundary token can only be first or last in an n-gram."""

    def __init__(self, rows: pa.RecordBatch, order: int):
        tokens, self.offsets, train_mask = _token_stream(rows)
        unique_idx, word_ids = distinct(tokens)
        self.words, self.levels = word_ids[1:], []
        self.tallies = [
            KeyCounts(
                tokens[unique_idx],
                np.bincount(word_ids[train_mask], minlength=len(unique_idx)),
            )
        ]
        # For the n-gram ending at each position, track its fingerprint and its index among the distinct n-grams.
        keys = tokens.copy()
        ngram_ids = word_ids.copy()
        positions = np.arange(1, len(tokens))
        for _ in range(1, order):
            keys[positions] = combine_fingerprints(
                keys[positions - 1], tokens[positions]
            )
            unique_idx, new_ids = distinct(keys[positions])
            ends = positions[unique_idx]
            self.tallies.append(
                KeyCounts(
                    keys[ends],
                    np.bincount(new_ids[train_mask[positions]], minlength=len(ends)),
                )
            )
            self.levels.append(
                NgramLevel(ngram_ids[ends - 1], ngram_ids[ends], word_ids[ends])
            )
            ngram_ids[positions] = new_ids
            positions = positions[tokens[positions] != _BOUNDARY] + 1
