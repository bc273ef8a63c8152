"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented by
the mean of its embeddings, which a softmax layer maps to class probabilities. Both are trained with stochastic
gradient descent. To parallelise training, each task fits a few dimensions on its own partition of the sample. The
tables are then concatenated into one model whose logits are the mean of the per-task logits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from skyweave.llm.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    count_pairs,
)
from skyweave.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    OutputSchema,
    iter_chunks,
    make_text_udf,
)
from skyweave.llm.words import Words, combine_fingerprints, span_fingerprints
from skyweave.sources.scratch import materialize, scratch_scope

# Character n-grams need about 100x the memory of their input, so generate them in windows of this many bytes.
WINDOW_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityTraining:
    """Model hyperparameters, training sample limit (``max_examples``) and optimiser settings.

    Each task runs ``steps`` single-document SGD steps, regardless of how many documents it has.
    """

    n_classes: int = 2
    bucket_bits: int = 17
    character_ngrams: tuple[int, ...] = (1, 2, 3, 4)
    dimensions_per_task: int = 8
    max_examples: int = 12_000
    examples_per_task: int = 2_000
    steps: int = 12_000
    learning_rate: float = 1.0


def _bigram_fingerprints(words: Words) -> np.ndarray:
    """Fingerprint the bigram formed by each word and the previous word in the same text."""
    previous = np.roll(words.fingerprints, 1)
    previous[words.offsets[words.text_numbers] == np.arange(len(words))] = 0
    # Map all repeated-word bigrams to one feature, so repetition is also detected for unseen words.
    return np.where(
        previous == words.fingerprints,
        0,
        combine_fingerprints(previous, words.fingerprints),
    )


def _iter_subword_fingerprints(
    words: Words, word_idx: np.ndarray, ngram_sizes: tuple[int, ...]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield fingerprints of the selected words and their character n-grams, one byte window at a time.

    Each item contains the slice of ``word_idx`` covered, the flattened per-word fingerprint lists, and their offsets.
    Words are padded with a space on each side as boundary markers. An n-gram belongs to the window of its first byte.
    """
    bounds = lengths_to_offsets(words.ends[word_idx] - words.starts[word_idx] + 2)
    for start in range(0, bounds[-1], WINDOW_BYTES):
        stop = min(start + WINDOW_BYTES, bounds[-1])
        word_slice = slice(
            bounds.searchsorted(start, "right") - 1, bounds.searchsorted(stop)
        )
        local_bounds = bounds[word_slice.start : word_slice.stop + 1] - start
        clipped = local_bounds.clip(0, stop - start + 4 * max(ngram_sizes))
        has_start = local_bounds[:-1] == clipped[:-1]
        has_end = local_bounds[1:] == clipped[1:]
        byte_idx = concat_ranges(
            words.starts[word_idx[word_slice]] - 1 + (clipped - local_bounds)[:-1],
            np.diff(clipped),
        )
        padded = np.frombuffer(words.data, np.uint8)[byte_idx]
        padded[clipped[:-1][has_start]] = padded[clipped[1:][has_end] - 1] = ord(" ")
        char_offsets = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
        first_chars, data = np.searchsorted(
            char_offsets, clipped
        ), padded.tobytes() + bytes(8)

        chars_in_window = np.diff(
            np.minimum(first_chars, char_offsets.searchsorted(stop - start))
        )
        counts = [
            (np.diff(first_chars) - size + 1).clip(0, chars_in_window)
            for size in ngram_sizes
        ]
        offsets = lengths_to_offsets(sum(counts) + has_start)
        hashes = np.empty(offsets[-1], np.uint64)
        write_pos = offsets[:-1] + has_start
        hashes[offsets[:-1][has_start]] = words.fingerprints[
            word_idx[word_slice][has_start]
        ]
        for size, count in zip(ngram_sizes, counts):
            starts = concat_ranges(first_chars[:-1], count)
            hashes[concat_ranges(write_pos, count)] = span_fingerprints(
                data, char_offsets[starts], char_offsets[starts + size]
            )
            write_pos += count
        yield word_slice, hashes, offsets


class _Subwords:
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: QualityTraining):
        self._words = Words(texts)
        self._settings = settings
        self._samples, self._word_numbers = distinct(self._words.fingerprints)
        self._pairs = self._buckets(_bigram_fingerprints(self._words))
        self.has_words = np.diff(self._words.offsets) > 0

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` over each text's features. Texts without words get zeros."""
        word_sums = np.zeros((len(self._samples), table.shape[1]))
        n_features = np.zeros(len(self._samples), np.int64)
        for word_slice, hashes, offsets in self._windows():
            word_sums[word_slice] += reduce_lists(
                table.take(self._buckets(hashes), axis=0), offsets
            )
            n_features[word_slice] += np.diff(offsets)
        rows = word_sums.take(self._word_numbers, axis=0) + table.take(
            self._pairs, axis=0
        )
        counts = reduce_lists(n_features[self._word_numbers] + 1, self._words.offsets)
        return reduce_lists(rows, self._words.offsets) / np.maximum(counts, 1)[:, None]

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features as distinct bucket indices and their relative frequencies."""
        word_ids, text_ids, term_counts = count_pairs(
            self._word_numbers, self._words.text_numbers
        )
        keys, counts = np.unique(
            self._words.text_numbers << 32 | self._pairs, return_counts=True
        )
        for word_slice, hashes, offsets in self._windows():
            postings = slice(
                *word_ids.searchsorted([word_slice.start, word_slice.stop])
            )
            local_ids = word_ids[postings] - word_slice.start
            lengths = np.diff(offsets)[local_ids]
            new_keys = (
                np.repeat(text_ids[postings], lengths) << 32
                | self._buckets(hashes)[concat_ranges(offsets[local_ids], lengths)]
            )
            keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
            counts = np.bincount(
                inverse, np.append(counts, np.repeat(term_counts[postings], lengths))
            )
        key_text_ids = keys >> 32
        weights = (counts / np.bincount(key_text_ids, counts)[key_text_ids]).astype(
            np.float32
        )
        split_points = np.searchsorted(key_text_ids, np.arange(1, len(self.has_words)))
        return list(
            zip(
                np.split(keys.astype(np.int32), split_points),
                np.split(weights, split_points),
            )
        )

    def _windows(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        return _iter_subword_fingerprints(
            self._words, self._samples, self._settings.character_ngrams
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._settings.bucket_bits).view(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Embeddings (buckets x dimensions) and the softmax layer (dimensions x classes)."""

    embeddings: np.ndarray
    output: np.ndarray
    settings: QualityTraining

    def score(
        self,
        spark: SparkSession,
        text: Column | str = "text",
        label: int = 1,
        if_empty: float = 0.0,
    ) -> Column:
        """Return the probability of ``label``, or ``if_empty`` if the text is null or has no words. Needs no shuffle."""
        # Mean pooling and the output layer are both linear, so broadcast only the precomputed per-bucket logits.
        logits = spark.sparkContext.broadcast(self.embeddings @ self.output)
        settings = self.settings

        def score(texts: pa.Array) -> Columns:
            subwords = _Subwords(texts, settings)
            return {
                "score": np.where(
                    subwords.has_words,
                    _softmax(subwords.means(logits.value))[:, label],
                    if_empty,
                )
            }

        return make_text_udf(spark, score, "score double")(text)["score"]


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualityTraining = QualityTraining()
) -> QualityModel:
    """Train a classifier on ``docs`` joined to ``labels`` by ``doc_id``, with ``label`` from 0 to ``n_classes`` - 1.

    Samples at most ``settings.max_examples`` by id hash, without truncating texts. Null ids, out-of-range labels and
    texts without words contribute nothing, and rows are deduplicated. With no examples, the model predicts a
    uniform distribution.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.select("doc_id", "label")
        .filter(col("label").between(0, settings.n_classes - 1))
        .distinct()
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "semi"
    ).withColumn("lot", xxhash64("doc_id"))
    output = OutputSchema(spark, "task bigint, embeddings binary, output binary")

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [(name, "ascending") for name in ("lot", "label", "text")]
        )
        chunks = iter_chunks(examples.to_batches(), "text", CHUNK_BYTES // 4)
        bags = [
            bag for chunk in chunks for bag in _Subwords(chunk["text"], settings).bags()
        ]
        task_id = examples["task"][0].as_py()
        embeddings, layer = run_sgd(
            bags, examples["label"].to_pylist(), settings, seed=task_id
        )
        return output.table(
            {
                "task": [task_id],
                "embeddings": [embeddings.tobytes()],
                "output": [layer.tobytes()],
            }
        )

    with scratch_scope(spark):
        sampled_labels = materialize(
            valid_labels.orderBy("lot", "label").limit(settings.max_examples)
        )
        n_tasks = max(1, math.ceil(sampled_labels.count() / settings.examples_per_task))
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .distinct()
        )
        examples = materialize(examples.withColumn("task", pmod("lot", lit(n_tasks))))
        models = (
            examples.repartitionByRange(n_tasks, "task")
            .groupBy("task")
            .applyInArrow(fit, output.schema)
            .collect()
        )

    dim, models = settings.dimensions_per_task, sorted(models)
    if not models:
        return QualityModel(*run_sgd([], [], settings, seed=0), settings)
    embeddings = np.hstack(
        [np.frombuffer(row.embeddings, np.float32).reshape(-1, dim) for row in models]
    )
    layer = np.vstack(
        [np.frombuffer(row.output, np.float32).reshape(dim, -1) for row in models]
    )
    return QualityModel(embeddings, layer / len(models), settings)


def run_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    settings: QualityTraining,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output layer with SGD on cross-entropy, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    dim = settings.dimensions_per_task
    embeddings = rng.uniform(
        -1 / dim, 1 / dim, (1 << settings.bucket_bits, dim)
    ).astype(np.float32)
    layer = np.zeros((dim, settings.n_classes), np.float32)
    if not bags:
        return embeddings, layer
    # Viewing each row as a single void element makes scatter writes several times faster.
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    epochs = [
        rng.permutation(len(bags)) for _ in range(math.ceil(settings.steps / len(bags)))
    ]
    for step, example_idx in enumerate(np.concatenate(epochs)[: settings.steps]):
        buckets, weights = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        grad = _softmax(hidden @ layer)
        grad[labels[example_idx]] -= 1
        grad *= settings.learning_rate * (1 - step / settings.steps)
        vectors -= np.dot(weights[:, None], (layer @ grad)[None])
        row_view.put(buckets, vectors.view(row_view.dtype))
        layer -= np.outer(hidden, grad)
    return embeddings, layer


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
