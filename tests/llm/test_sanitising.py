"""Tests for redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter
from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyweave.llm.personal_data import KINDS, find_personal_data
from skyweave.llm.queries import personal_data_report
from skyweave.llm.sanitising import DisclosureLimits, sanitise
from skyweave.operators import joins
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, match):
        digits = list(map(int, re.findall("[0-9]", match)))[::-1]
        luhn_sum = sum(
            digit * 2 - 9 * (digit > 4) if pos % 2 else digit
            for pos, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


TEXT_FRAGMENTS = [
    *"aé@._-+ 1",
    "00",
    "256",
    "x@y.z",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "(555) 0100",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=2000)
def test_pii_detection_matches_reference_regexes(text):
    assert find_personal_data(text) == reference_pii_spans(text)


def test_pii_detection_runs_in_linear_time_on_long_words():
    start = time.process_time()
    for text in (
        "a" * 500_000 + "@",
        "7" * 500_000,
        "a@" * 250_000,
        "0" * 100_000 + "1.2.3.4",
    ):
        find_personal_data(text)
    assert time.process_time() - start < 20


@pytest.mark.parametrize("broadcast_rows", [1_000_000, -1])
def test_generalises_or_removes_disclosing_terms_and_preserves_clean_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    redactions = {
        "ask Marzipanek at mp@example.org today": "ask Mar* at [EMAIL] today",
        "é MP@example.org is marzipanek, today": "é [EMAIL] is mar*, today",
        "ask Zyxwell at +1 (555) 010-0199": "ask [REMOVED] at [PHONE]",
        "zyxwell is +1 555 010 0199": "[REMOVED] is [PHONE]",
        "Solitaire is at 192.0.2.1 today +378282246310005": "[REMOVED] is at [IP] today [PHONE]",
    }
    rows = with_edge_case_rows(
        ["é ask at the market, it is open today"] * 40 + list(redactions)
    )
    docs = documents(spark, rows)
    sanitised_df = sanitise(docs)
    assert set(sanitised_df.columns) == set(docs.columns)
    actual = sanitised_df.collect()
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(expected)
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in actual}
    assert spans[41] == [("email", 2, 16), ("generalised", 20, 30)]
    assert spans[44] == [
        ("removed", 0, 9),
        ("ip", 16, 25),
        ("phone", 32, 48),
        ("card", 33, 48),
    ]


def test_scores_disclosure_for_entity_in_single_document(spark):
    texts = [
        "ask Marzipanek at mp@example.org",
        "ask Zyxwell at +1 555 010 0199",
        *["ask at the market"] * 10,
    ]
    actual = (
        sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        "ask Mar* at [EMAIL]",
        "ask [REMOVED] at [PHONE]",
        *texts[2:],
    ]


def test_redacts_name_near_two_identifiers_but_keeps_label_near_many(spark):
    texts = ["ask Marzipanek at mp@example.org", "ask Marzipanek at +1 555 010 0199"]
    texts += [f"contact p{i}@example.org" for i in range(5)] + [
        "ask at the market"
    ] * 2000
    actual = (
        sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    redacted_texts = [
        "ask Mar* at [EMAIL]",
        "ask Mar* at [PHONE]",
        *["contact [EMAIL]"] * 5,
    ]
    assert [row.text for row in actual] == redacted_texts + texts[7:]


def test_term_cooccurring_once_is_redacted_only_in_documents_with_that_entity(spark):
    texts = [
        "Zyxwell zw@example.org",
        "Zyxwell is at zw@example.org",
        "Zyxwell is at desk@example.org",
        "Zyxwell is",
    ]
    texts += ["it is at the market"] * 60
    limits = DisclosureLimits(window_terms=1, max_disclosure=0.55)
    actual = (
        sanitise(documents(spark, list(enumerate(texts))), limits)
        .orderBy("doc_id")
        .collect()
    )
    redacted_texts = [
        "[REMOVED] [EMAIL]",
        "[REMOVED] is at [EMAIL]",
        "Zyxwell is at [EMAIL]",
    ]
    assert [row.text for row in actual] == redacted_texts + texts[3:]


def test_terms_over_disclosure_limit_match_brute_force(spark):
    rng = random.Random(6)
    limits = DisclosureLimits(window_terms=3, max_disclosure=0.55)
    words = make_vocabulary(150) + [f"p{i}@example.org" for i in range(15)]
    texts = [make_random_text(rng, words, 10) for _ in range(150)]
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    pair_counts = Counter()
    context_doc_freq = Counter()
    for tokens in map(str.split, texts):
        entity_positions = [pos for pos, token in enumerate(tokens) if "@" in token]
        contexts = [
            (tokens[pos], context)
            for pos in entity_positions
            for context in (tokens[:pos][::-1], tokens[pos + 1 :])
        ]
        # Another email address counts as three terms, so it fills the rest of the window.
        cooccurrences = {
            (entity, word)
            for entity, context in contexts
            for word in takewhile(str.isalpha, context[:3])
        }
        pair_counts.update(cooccurrences)
        context_doc_freq.update({word for _, word in cooccurrences})

    def pmi_ratio(n_both, n_entity, term):
        return math.log(n_both * len(texts) / n_entity / doc_freq[term]) / math.log(
            len(texts) / n_entity
        )

    def score_disclosure(entity, term):
        entity_freqs = [
            doc_freq[other_entity] for other_entity, word in pair_counts if word == term
        ]
        joint_score = (
            pmi_ratio(context_doc_freq[term], sum(entity_freqs), term)
            if len(entity_freqs) <= limits.entities_per_person
            else 0
        )
        return max(
            pmi_ratio(pair_counts[entity, term], doc_freq[entity], term), joint_score
        )

    global_terms = {
        term
        for (entity, term), count in pair_counts.items()
        if count >= 2 and score_disclosure(entity, term) >= 0.55
    }
    singleton_pairs = [
        pair
        for pair, count in pair_counts.items()
        if count == 1 and score_disclosure(*pair) >= 0.55
    ]
    assert global_terms and singleton_pairs
    for row in sanitise(documents(spark, list(enumerate(texts))), limits).collect():
        redacted_terms = [
            texts[row.doc_id][span.start : span.end]
            for span in row.spans
            if span.kind != "email"
        ]
        tokens = texts[row.doc_id].split()
        local_terms = {term for entity, term in singleton_pairs if entity in tokens}
        assert redacted_terms == [
            word for word in tokens if word in global_terms | local_terms
        ]


@pytest.mark.parametrize("texts", [[], ["all say a@example.org"] * 3])
def test_handles_empty_table_and_entity_present_in_every_document(spark, texts):
    actual = sanitise(documents(spark, list(enumerate(texts)))).collect()
    assert [row.text for row in actual] == ["all say [EMAIL]"] * len(texts)


def test_personal_data_report_counts_and_hashes_pattern_based_pii(spark, small_tables):
    actual_by_id = {
        row.doc_id: row for row in personal_data_report(spark, small_tables).collect()
    }
    for document in read_table_rows(small_tables, "documents"):
        row, spans = actual_by_id.pop(document["doc_id"]), reference_pii_spans(
            document["text"]
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == formatted_spans
    assert not actual_by_id
