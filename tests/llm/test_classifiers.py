"""Test the accuracy of the toxicity and quality classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyweave.llm.quality import QualityTraining, train_quality
from skyweave.llm.queries import quality_scores, toxicity_scores
from skyweave.llm.toxicity import ToxicityTraining, risk_gradient, train_toxicity
from tests.llm.corpus import (
    documents,
    assign_fold,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
)

# These insults are made up for the tests.
INSULTS = ["grobnak", "Snivelwort!", "muckwit", "dreglump"]
SMALL_MODEL = QualityTraining(
    bucket_bits=14, examples_per_task=150, max_examples=280, steps=3000
)


def test_risk_estimate_matches_supervised_risk_and_is_non_negative():
    toxic_mask = np.arange(10) < 2
    all_mask = np.ones(10, bool)
    scores = np.linspace(0.9, 0.1, 10)
    risk, gradients = risk_gradient(scores, toxic_mask, all_mask, prior=0.2)
    assert risk == pytest.approx(np.where(toxic_mask, 1 - scores, scores).mean())
    assert (gradients[toxic_mask] < 0).all() and (gradients[~toxic_mask] > 0).all()

    overfit_scores = np.where(toxic_mask, 0.99, 0.01)
    risk, gradients = risk_gradient(overfit_scores, toxic_mask, ~toxic_mask, prior=0.2)
    assert risk == pytest.approx(0.2 * 0.01)
    assert (gradients[toxic_mask] > 0).all() and (gradients[~toxic_mask] < 0).all()


def test_detects_unlabelled_toxic_documents(spark):
    rng = random.Random(4)
    vocabulary = make_vocabulary(400)
    texts = [
        " ".join(
            [
                make_random_text(rng, vocabulary, rng.randint(5, 150)),
                *rng.sample(INSULTS, 2 * (doc_id % 5 == 0)),
            ]
        )
        for doc_id in range(900)
    ]
    docs = documents(spark, with_edge_case_rows(texts))
    confirmed = docs.filter("doc_id % 15 = 0 AND doc_id < 900 OR doc_id IS NULL")
    model = train_toxicity(
        docs, confirmed, 0.2, ToxicityTraining(max_confirmed=50, max_unlabelled=600)
    )
    scored = docs.select("text", model.score(spark)).collect()
    assert len(scored) == len(with_edge_case_rows(texts))
    for text, score in scored:
        assert 0 <= score <= 1 and (score >= 0.3) == any(
            insult in (text or "") for insult in INSULTS
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some text")]])
def test_models_return_constant_scores_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    test_docs = documents(spark, [(1, "any text")])
    toxicity = train_toxicity(docs, docs.limit(0), 0.1).score(spark)
    quality = train_quality(
        docs, spark.createDataFrame([], "doc_id bigint, label int"), SMALL_MODEL
    ).score(spark)
    assert tuple(test_docs.select(toxicity, quality).first()) == pytest.approx(
        (0.1, 0.5)
    )
    assert len(docs.select(toxicity, quality).collect()) == len(rows)


def test_subword_features_detect_low_quality_text_with_unseen_words(spark):
    rng = random.Random(5)
    # Synthesize low-quality text by uppercasing, appending symbols or repeating words.
    corruptions = [
        str.upper,
        lambda word: f"{word}###",
        lambda word: " ".join([word] * 8),
    ]

    def make_text(doc_id, vocabulary):
        clean_text = make_random_text(rng, vocabulary, rng.randint(20, 60))
        return (
            clean_text
            if doc_id % 2
            else " ".join(map(corruptions[doc_id % 3], clean_text.split()))
        )

    train_vocab = make_vocabulary(600, seed=1)
    test_vocab = make_vocabulary(600, seed=2)
    docs = documents(
        spark,
        with_edge_case_rows(
            [
                make_text(doc_id, train_vocab if doc_id < 300 else test_vocab)
                for doc_id in range(400)
            ]
        ),
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (400, 0),
        (401, None),
        (402, 7),
    ]
    model = train_quality(
        docs, spark.createDataFrame(labels, "doc_id bigint, label int"), SMALL_MODEL
    )
    assert model.embeddings.shape == (1 << 14, 2 * SMALL_MODEL.dimensions_per_task)
    scores = dict(docs.select("doc_id", model.score(spark)).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == doc_id % 2 for doc_id in range(300, 400)])
        >= 0.97
    )
    assert scores[400] == scores[401] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    "query, label, fold, n_folds, threshold, least_f1",
    [
        (toxicity_scores, "toxic", 2, 4, 0.3, 0.7),
        (quality_scores, "quality", 1, 3, 0.5, 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, small_tables, tmp_path, query, label, fold, n_folds, threshold, least_f1
):
    results = {row.doc_id: row for row in query(spark, small_tables).collect()}
    labels = read_table_rows(small_tables, "labels")
    docs = read_table_rows(small_tables, "documents")
    assert len(results) == len(docs)
    for row in results.values():
        assert (row.held_out, row.predicted) == (
            assign_fold(row.doc_id, n_folds) == fold,
            row.score >= threshold,
        )
    held_out = [row for row in labels if results[row["doc_id"]].held_out]
    y_true, y_pred = np.array(
        [(row[label], results[row["doc_id"]].predicted) for row in held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true + y_pred).sum() >= least_f1

    for row in held_out:
        row[label] = 1 - row[label]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(docs[::-1]).select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert {row.doc_id: row for row in query(spark, str(tmp_path)).collect()} == results
