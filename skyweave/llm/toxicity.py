"""Toxicity classifier trained with positive-unlabelled (PU) learning, so no negative examples are required.

Unlabelled text is a mixture with a known fraction ``prior`` of toxic text, so the loss on the negative class can be
estimated as the loss on unlabelled text minus ``prior`` times the loss on the confirmed toxic documents. A flexible
model would drive that estimate below zero by overfitting the confirmed documents. The non-negative risk estimator of
Kiryo, Niu, du Plessis and Sugiyama (2017) prevents this.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    ln,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from skyweave.llm.arrays import (
    distinct,
    from_list_column,
    to_list_column,
    parent_indices,
    count_pairs,
)
from skyweave.llm.tasks import Columns, map_texts, make_text_udf
from skyweave.llm.words import WHITESPACE_AND_PUNCTUATION, Words
from skyweave.sources.scratch import materialize, scratch_scope

STEM_CHARACTERS = (4, 6)
_SHORT_TEXT_WORDS = 200


@dataclass(frozen=True)
class ToxicityTraining:
    """Sample size limits, feature selection thresholds and optimiser settings.

    A term is selected if it occurs in confirmed documents at least ``min_lift`` times as often as in unlabelled ones,
    with a log-likelihood ratio of at least ``min_evidence``. The number of features is bounded only by the sample.
    """

    max_confirmed: int = 10_000
    max_unlabelled: int = 40_000
    min_lift: float = 2.0
    min_evidence: float = 5.0
    steps: int = 400
    learning_rate: float = 0.05
    weight_decay: float = 1e-5


class Features(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per term."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the fingerprints of words and word stems."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means more likely toxic. Null or empty texts get the minimum."""
        return _sigmoid(_features(texts, self.terms).times(self.weights) + self.bias)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return :meth:`scores` as a column expression. Does not require a shuffle."""
        score_udf = make_text_udf(
            spark, lambda texts: {"score": self.scores(texts)}, "score double"
        )
        return score_udf(make_valid_utf8(text))["score"]


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicityTraining = ToxicityTraining(),
) -> ToxicityModel:
    """Train a model on ``docs``, given their toxic fraction ``prior`` and the ``confirmed`` toxic ``doc_id`` values.

    Both inputs are sampled by id hash, up to the limits in ``settings``; sampled texts are not truncated. Rows with
    a null id are skipped. If there are no confirmed documents or discriminative terms, every text scores ``prior``.
    """

    def sample_ids(df: DataFrame, max_rows: int, label_col: str) -> DataFrame:
        ids = df.select("doc_id").dropna().distinct()
        return (
            ids.orderBy(xxhash64("doc_id"))
            .limit(max_rows)
            .withColumn(label_col, lit(True))
        )

    with scratch_scope(docs.sparkSession):
        positives = sample_ids(
            confirmed.join(docs.select("doc_id"), "doc_id", "semi"),
            settings.max_confirmed,
            "confirmed",
        )
        labels = materialize(
            positives.join(
                sample_ids(docs, settings.max_unlabelled, "unlabelled"),
                "doc_id",
                "full",
            )
        )
        texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
        examples = texts.join(broadcast(labels.fillna(False)), "doc_id").drop("doc_id")
        terms, evidence = _select_discriminative_terms(examples, settings)
        if not len(terms):
            clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
            return ToxicityModel(
                terms, np.zeros(0), float(np.log(clipped_prior / (1 - clipped_prior)))
            )
        features, is_confirmed, is_unlabelled = _collect_features(
            examples, terms, settings
        )
    # Scale down terms near the evidence threshold so that weight decay regularises them the most.
    term_scales = 1 - 0.9 * settings.min_evidence / evidence
    features = features._replace(values=features.values * term_scales[features.columns])
    weights, bias = minimise_risk(
        features, is_confirmed, is_unlabelled, prior, len(terms), settings
    )
    return ToxicityModel(terms, weights * term_scales, bias)


def risk_gradient(
    scores: np.ndarray,
    is_confirmed: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss and the training gradient for each logit.

    While the estimated negative-class risk is below zero, descending this gradient only raises that estimate.
    """
    positive_weights = prior * is_confirmed / is_confirmed.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    positive_risk = (positive_weights * (1 - scores)).sum()
    negative_risk = (negative_weights * scores).sum()
    score_grad = (
        negative_weights - positive_weights if negative_risk >= 0 else -negative_weights
    )
    return positive_risk + max(negative_risk, 0.0), score_grad * scores * (1 - scores)


def minimise_risk(
    features: Features,
    is_confirmed: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    n_terms: int,
    settings: ToxicityTraining,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with full-batch Adam. Weights are clipped at zero so no term can offset another."""
    params, moment1, moment2 = np.zeros((3, n_terms + 1))
    weights = params[:-1]
    for step in range(1, settings.steps + 1):
        _, logit_grad = risk_gradient(
            _sigmoid(features.times(weights) + params[-1]),
            is_confirmed,
            is_unlabelled,
            prior,
        )
        weight_grad = np.bincount(
            features.columns, features.values * logit_grad[features.rows], n_terms
        )
        gradient = np.append(
            weight_grad + settings.weight_decay * weights, logit_grad.sum()
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        params -= (
            settings.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of all words and stems, their text indices, and the word count of each text."""
    words = Words(pc.utf8_lower(texts), separators=WHITESPACE_AND_PUNCTUATION)
    terms = np.concatenate(
        [words.fingerprints, *map(words.stems, STEM_CHARACTERS)]
    ).view(np.int64)
    return (
        terms,
        np.tile(words.text_numbers, 1 + len(STEM_CHARACTERS)),
        np.diff(words.offsets),
    )


def _features(texts: pa.Array, vocabulary: np.ndarray) -> Features:
    """Compute sublinear term frequencies, normalised by length because long texts match more terms by chance."""
    terms, text_indices, lengths = _extract_terms(texts)
    columns = pd.Index(vocabulary).get_indexer(terms)
    rows, columns, counts = count_pairs(
        text_indices[columns >= 0], columns[columns >= 0]
    )
    return Features(
        len(texts),
        rows,
        columns,
        np.sqrt(counts / (1 + lengths[rows] / _SHORT_TEXT_WORDS)),
    )


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicityTraining
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms overrepresented in confirmed documents and their Poisson log-likelihood ratios."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        terms, text_indices, _ = _extract_terms(batch["text"])
        unique_indices, term_ids = distinct(terms)
        rows, term_ids, _ = count_pairs(text_indices, term_ids)
        return {"term": terms[unique_indices]} | {
            label_col: np.bincount(
                term_ids[batch[label_col].to_numpy(zero_copy_only=False)[rows]],
                minlength=len(unique_indices),
            )
            for label_col in ("confirmed", "unlabelled")
        }

    n_confirmed, n_unlabelled = examples.agg(
        count_if("confirmed"), count_if("unlabelled")
    ).first()
    observed = F.sum("confirmed")
    expected = (F.sum("unlabelled") + 1) * (n_confirmed / max(n_unlabelled, 1))
    evidence = observed * ln(try_divide(observed, expected)) - observed + expected
    selected_terms = (
        map_texts(
            examples,
            count_doc_frequencies,
            "term bigint, confirmed bigint, unlabelled bigint",
        )
        .groupBy("term")
        .agg(try_divide(observed, expected).alias("lift"), evidence.alias("evidence"))
        .where(
            (col("lift") >= settings.min_lift)
            & (col("evidence") >= settings.min_evidence)
        )
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return selected_terms["term"].to_numpy(), selected_terms["evidence"].to_numpy()


def _collect_features(
    examples: DataFrame, terms: np.ndarray, settings: ToxicityTraining
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect the sample's features and labels to the driver, in an order independent of input partitioning."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = _features(batch["text"], terms)
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        list_columns = {
            "terms": to_list_column(features.columns, offsets),
            "amounts": to_list_column(features.values, offsets),
        }
        return {
            "confirmed": batch["confirmed"],
            "unlabelled": batch["unlabelled"],
        } | list_columns

    columns = (
        "confirmed boolean, unlabelled boolean, terms array<int>, amounts array<float>"
    )
    features_df = map_texts(examples, extract_features, columns)
    max_rows = settings.max_confirmed + settings.max_unlabelled
    table = (
        features_df.orderBy(xxhash64(*features_df.columns)).limit(max_rows).toArrow()
    )
    columns, offsets = from_list_column(table["terms"].combine_chunks())
    values, _ = from_list_column(table["amounts"].combine_chunks())
    features = Features(len(table), parent_indices(offsets), columns, values)
    return features, table["confirmed"].to_numpy(), table["unlabelled"].to_numpy()
