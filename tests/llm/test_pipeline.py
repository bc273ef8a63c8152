"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from skyweave.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
)


def run_all_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        docs, results[name] = output_df, output_df.collect()
    return results


def test_each_stage_output_propagates_downstream(spark, small_tables, library_ids):
    rng = random.Random(10)
    words = make_vocabulary(500)
    texts = [make_random_text(rng, words, 100) for _ in range(40)]
    # The insults and the email address are synthetic test data.
    texts += [f"{texts[2]} you stupid pathetic idiot, worthless trash"]
    texts += [f"{texts[3]} indeed", "write to pat@example.org"]
    rows = [
        (doc_id, text, "ab"[(doc_id or 0) % 2])
        for doc_id, text in with_edge_case_rows(texts)
    ]
    results = run_all_stages(spark, documents(spark, rows), small_tables)
    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == {40: 1}
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == {0: 1, 41: 1}
    redacted_rows = set(results["personal_data"]) - set(results["near_duplicates"])
    # No other document contains "write" or "to", so both words disclose the email address and are redacted.
    redacted_text = "[REMOVED] [REMOVED] [EMAIL]"
    assert [(row.doc_id, row.text, row.n_chars) for row in redacted_rows] == [
        (42, redacted_text, 27)
    ]
    assert id_counts["personal_data"] == id_counts["near_duplicates"]
    assert (
        set(results["mixing"]) <= set(results["personal_data"])
        and id_counts["mixing"][42] == 2
    )
    assert sort_rows(
        [row.doc_id] for row in results["packing"] if row.piece == 0
    ) == sort_rows([row.doc_id] for row in results["mixing"])
    n_tokens = sum(len(library_ids(row.text)) + 1 for row in results["mixing"])
    assert sum(row.length for row in results["packing"]) == n_tokens
    packed_token_ids = {
        tuple(np.frombuffer(row.ids, "<u4"))
        for row in results["packing"]
        if row.doc_id == 42
    }
    assert packed_token_ids == {(*library_ids(redacted_text), 1)}


def test_no_stage_truncates_long_texts(spark, small_tables, library_ids):
    body = make_random_text(random.Random(12), make_vocabulary(5000), 250_000)
    # The insults and the email address are synthetic test data.
    texts = [
        f"{body} pat@example.org",
        f"{body} indeed",
        body + " you stupid pathetic idiot, worthless trash" * 9000,
    ]
    results = run_all_stages(
        spark, documents(spark, list(enumerate(texts))), small_tables
    )
    assert sorted(row.doc_id for row in results["toxicity"]) == [0, 1]
    assert [row.doc_id for row in results["near_duplicates"]] == [0]
    assert {row.text for row in results["mixing"]} == {f"{body} [EMAIL]"}
    n_tokens = len(library_ids(f"{body} [EMAIL]")) + 1
    assert sum(row.length for row in results["packing"]) == n_tokens * len(
        results["mixing"]
    )


def test_empty_table_returns_no_rows_at_every_stage(spark, tiny_tables):
    assert not any(run_all_stages(spark, documents(spark, []), tiny_tables).values())


def test_full_pipeline_deduplicates_texts_across_doc_ids(spark, tiny_tables):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_tables, "documents")
    }
    copy_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, tiny_tables).filter("piece = 0").collect()
    )
    assert max(copy_counts.values()) == 2 and len(
        {texts_by_id[doc_id] for doc_id in copy_counts}
    ) == len(copy_counts)
    assert len(copy_counts) / len(texts_by_id) == pytest.approx(0.7, abs=0.2)
