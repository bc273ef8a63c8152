"""Test both classifiers' features, term selection and scores against pure Python references on synthetic texts."""

import math
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from skyweave.llm import quality
from skyweave.llm.quality import QualityModel, QualityTraining, train_quality
from skyweave.llm.toxicity import train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    make_vocabulary,
    split_into_words,
)

UINT64_MASK = 2**64 - 1
SMALL_MODEL = QualityTraining(bucket_bits=10, steps=3000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_random_text(random.Random(n), make_vocabulary(30), n) for n in range(12)),
]


def chained(prev_hash, next_value):
    value = prev_hash * 0x9E3779B97F4A7C15 + next_value & UINT64_MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return value ^ value >> 31


def fingerprint(text):
    if len(data := text.encode()) > 64:
        return xxh3_64_intdigest(data)
    value = len(data) + 1
    for start in range(0, len(data), 8):
        value = chained(value, int.from_bytes(data[start : start + 8], "little"))
    return value


def count_subword_buckets(text):
    features, prev_hash = [], 0
    for word in split_into_words(text):
        word_hash, padded = fingerprint(word), f" {word} "
        features += [
            word_hash,
            0 if word_hash == prev_hash else chained(prev_hash, word_hash),
        ]
        features += [
            fingerprint(padded[i : i + n])
            for n in (1, 2, 3, 4)
            for i in range(len(padded) - n + 1)
        ]
        prev_hash = word_hash
    return Counter(feature >> 64 - SMALL_MODEL.bucket_bits for feature in features)


def terms_of(text):
    words = re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", (text or "").lower()
    )
    prefix_hashes = [
        fingerprint(word[:n]) ^ UINT64_MASK for word in words for n in (4, 6)
    ]
    return Counter([*map(fingerprint, words), *prefix_hashes]), len(words)


@pytest.mark.parametrize("window_bytes", [1, 7, quality.WINDOW_BYTES])
def test_subword_features_match_reference_for_any_window_size(
    monkeypatch, window_bytes
):
    monkeypatch.setattr(quality, "WINDOW_BYTES", window_bytes)
    subwords = quality._Subwords(pa.array(TEXTS), SMALL_MODEL)
    for text, (bucket_ids, weights), mean in zip(
        TEXTS, subwords.bags(), subwords.means(np.eye(1024)), strict=True
    ):
        bucket_counts = count_subword_buckets(text)
        expected = {
            bucket: n / bucket_counts.total() for bucket, n in bucket_counts.items()
        }
        assert dict(zip(bucket_ids.tolist(), weights.tolist())) == pytest.approx(
            expected
        )
        assert mean == pytest.approx(
            [expected.get(bucket, 0) for bucket in range(1024)]
        )


def test_quality_scores_match_reference(spark):
    rng = np.random.default_rng(1)
    model = QualityModel(
        rng.normal(size=(1024, 4)), rng.normal(size=(4, 2)), SMALL_MODEL
    )
    for text, score in (
        documents(spark, list(enumerate(TEXTS)))
        .select("text", model.score(spark))
        .collect()
    ):
        if bucket_ids := list(count_subword_buckets(text).elements()):
            negative_logit, positive_logit = (
                model.embeddings[bucket_ids].mean(axis=0) @ model.output
            )
        assert score == pytest.approx(
            1 / (1 + math.exp(negative_logit - positive_logit)) if bucket_ids else 0
        )


def test_peak_memory_is_bounded_for_text_without_whitespace():
    texts = pa.array(["abcdé" * 1_000_000])
    tracemalloc.start()
    subwords = quality._Subwords(texts, SMALL_MODEL)
    (mean,), ((_, weights),) = subwords.means(np.ones((1024, 1))), subwords.bags()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [*mean, weights.sum()] == pytest.approx([1, 1]) and peak_bytes < 150e6


def test_toxicity_terms_and_scores_match_reference_without_truncating_long_texts(spark):
    rng = random.Random(2)
    vocabulary = make_vocabulary(60)
    texts = [
        make_random_text(rng, vocabulary, 20) + " Grobnak, muckwit!" * (n < 12)
        for n in range(200)
    ] + EDGE_CASE_TEXTS
    # This term is selected only if its occurrence at the end of the very long text is counted.
    texts[:4] = [f"{text} dreglump" for text in texts[:4]]
    texts[4] = f"{make_random_text(rng, vocabulary, 200_000)} {texts[4]} dreglump"
    docs = documents(spark, list(enumerate(texts)))
    model = train_toxicity(docs, docs.filter("doc_id < 12"), prior=0.06)

    doc_features = list(map(terms_of, texts))
    toxic_freq, corpus_freq = (
        Counter(term for terms, _ in doc_features[:n] for term in terms)
        for n in (12, None)
    )
    expected_freq = {
        term: (corpus_freq[term] + 1) * 12 / len(texts) for term in toxic_freq
    }
    log_likelihood_ratio = {
        term: n * math.log(n / expected_freq[term]) - n + expected_freq[term]
        for term, n in toxic_freq.items()
    }
    weights = dict(zip(model.terms.view(np.uint64).tolist(), model.weights))
    assert weights.keys() == {
        term
        for term, n in toxic_freq.items()
        if n >= 2 * expected_freq[term] and log_likelihood_ratio[term] >= 5
    }
    assert fingerprint("dreglump") in weights
    for (terms, n_words), score in zip(doc_features, model.scores(pa.array(texts))):
        logit = sum(
            weights.get(term, 0) * math.sqrt(n / (1 + n_words / 200))
            for term, n in terms.items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit - model.bias)))


def test_quality_training_does_not_truncate_long_texts(spark):
    prefix = make_random_text(random.Random(3), make_vocabulary(60), 200_000)
    docs = documents(
        spark, [(0, prefix + " ZZZ" * 100_000), (1, prefix + " QQQ" * 100_000)]
    )
    model = train_quality(
        docs, docs.selectExpr("doc_id", "doc_id AS label"), SMALL_MODEL
    )
    scores = dict(
        documents(spark, [(0, "ZZZ"), (1, "QQQ")])
        .select("doc_id", model.score(spark))
        .collect()
    )
    assert scores[0] < 0.1 and scores[1] > 0.9
