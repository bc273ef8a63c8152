"""Tests that no operator truncates texts much longer than a task's usual chunk size."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from skyweave.llm.jaccard import JaccardJoin
from skyweave.llm.language_model import score_documents
from skyweave.llm.mixing import plan_mix
from skyweave.llm.packing import split_documents
from skyweave.llm.quality import QualityModel, QualityTraining
from skyweave.llm.queries import MIXTURE, VOCABULARY_FILE
from skyweave.llm.repetition import apply_repetition_rules
from skyweave.llm.sanitising import sanitise
from skyweave.llm.token_files import read_token_files, write_token_files
from skyweave.llm.tokens import Vocabulary
from skyweave.llm.toxicity import ToxicityModel
from skyweave.llm.words import Words
from tests.llm.corpus import documents, make_random_text, make_vocabulary

N_WORDS = 400_000
BODY = make_random_text(
    random.Random(11), sorted(set(make_vocabulary(20_000))), N_WORDS
)
# The insult and the email address are synthetic test data.
ENDING = " ".join(["", *BODY.split()[:60], "grobnak", "pat@example.org"])


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(0, BODY), (1, BODY + ENDING)], partitions=1)


def collect_values_by_doc_id(df, *columns):
    return [
        row[1] if len(row) == 2 else row[1:]
        for row in sorted(df.select("doc_id", *columns).collect())
    ]


def test_detects_repeat_between_start_and_end_of_text(docs):
    assert collect_values_by_doc_id(
        apply_repetition_rules(docs), "longest_repeat", "kept"
    ) == [(0, True), (60, False)]


def test_end_of_text_affects_classifier_scores(spark, docs):
    toxic_fingerprints = Words(pa.array(["grobnak"])).fingerprints.view(np.int64)
    clean_score, toxic_score = collect_values_by_doc_id(
        docs, ToxicityModel(toxic_fingerprints, np.ones(1), 0.0).score(spark)
    )
    assert clean_score == 0.5 < toxic_score
    model = QualityModel(
        np.random.default_rng(0).normal(size=(256, 2)),
        np.eye(2),
        QualityTraining(bucket_bits=8),
    )
    assert len(set(collect_values_by_doc_id(docs, model.score(spark)))) == 2


def test_redacts_email_at_end_of_text(docs):
    assert collect_values_by_doc_id(sanitise(docs), "text") == [
        BODY,
        BODY + ENDING.replace("grobnak pat@example.org", "gro* [EMAIL]"),
    ]


def test_counts_all_shingles_tokens_and_words(docs):
    assert collect_values_by_doc_id(
        JaccardJoin(docs).components(), "n_shingles", "component_id"
    ) == [(N_WORDS - 4, 0), (N_WORDS + 2, 0)]
    scores_df = score_documents(docs, col("doc_id") == 0)
    assert collect_values_by_doc_id(scores_df, "n_tokens", "n_known") == [
        (N_WORDS + 1, N_WORDS + 1),
        (N_WORDS + 63, N_WORDS + 61),
    ]
    assert collect_values_by_doc_id(plan_mix(docs, MIXTURE), "size") == [
        N_WORDS,
        N_WORDS + 62,
    ]


def test_pieces_and_token_files_contain_same_token_ids(
    spark, docs, library_ids, tmp_path
):
    vocabulary = Vocabulary.load(spark, VOCABULARY_FILE, end_id=2)
    write_token_files(docs, str(tmp_path), vocabulary)
    body_ids, extended_ids = collect_values_by_doc_id(
        read_token_files(spark, str(tmp_path)), "ids"
    )
    assert (
        extended_ids
        == body_ids[:-4] + np.array([*library_ids(ENDING), 2], "<u4").tobytes()
    )
    assert (
        b"".join(
            row.ids for row in sorted(split_documents(docs, vocabulary, 4096).collect())
        )
        == body_ids + extended_ids
    )
