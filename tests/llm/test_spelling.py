"""Test spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from skyweave.llm import word_trie
from skyweave.llm.spelling import group_spellings, extract_words
from skyweave.llm.word_trie import one_edit_pairs
from tests.llm.corpus import documents, sort_rows, with_edge_case_rows, split_into_words
from tests.sky import make_dataframe


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[mismatch_index:] == longer[mismatch_index + 1 :]


def reference_spelling_groups(counts, min_length, min_count, dominance):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def test_one_edit_pairs_returns_each_pair_once_for_dense_vocabulary(spark):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abé🙂", [5, 3, 1, 1], k=rng.randint(0, 9)))
        for _ in range(1500)
    }
    actual = one_edit_pairs(make_dataframe(spark, zip(words), "word string")).collect()
    assert sorted(map(sorted, actual)) == [
        list(pair)
        for pair in combinations(sorted(words), 2)
        if is_within_one_edit(*pair)
    ]


def test_groups_match_reference_with_ties_chains_edge_cases_and_long_words(
    spark, monkeypatch
):
    long_word = "".join(random.Random(2).choices("abcé", k=60_000))
    counts = {
        "spelling": 2000,
        "spellins": 200,
        "spellons": 20,
        "Spellos": 2,
        "spelloz": 19,
        "spellox": 1,
    }
    counts |= {
        "tiédown": 20,
        "tizdown": 20,
        "tiadown": 2,
        "ÉCOLIERS": 2,
        "écoliers": 30,
        "sixsix": 99,
        "sixsixx": 2,
    }
    counts |= {
        long_word: 20,
        long_word[1:]: 2,
        long_word[:-1] + "z": 3,
        long_word[:30_000] + "q" + long_word[30_000:]: 2,
    }
    rows = with_edge_case_rows([f"1{word},-" * n for word, n in counts.items()])
    advance_calls = []
    original_advance = word_trie._advance
    monkeypatch.setattr(
        word_trie,
        "_advance",
        lambda *tables: advance_calls.append(1) or original_advance(*tables),
    )

    docs_df = documents(spark, rows).selectExpr("*", "1 AS word")
    actual = group_spellings(
        extract_words(docs_df).selectExpr("*", "'extra' AS n", "'extra' AS form")
    ).collect()
    word_counts = Counter(
        re.findall(
            "[A-Za-zÀ-ÿ]+",
            " ".join(w for _, text in rows for w in split_into_words(text, lower=True)),
        )
    )
    assert sort_rows(actual) == sort_rows(
        reference_spelling_groups(word_counts, 7, 2, 10)
    )
    by_word = {row.word: row for row in actual}
    assert (
        by_word["spellos"].root,
        by_word["tiadown"].form,
        by_word[long_word].n_near,
    ) == ("spelling", "tizdown", 3)
    assert len(advance_calls) <= 4


def test_null_and_empty_words_return_no_rows(spark):
    blank_words_df = (
        extract_words(documents(spark, []))
        .select("word")
        .union(make_dataframe(spark, [(None,), ("",)] * 2, "word string"))
    )
    grouped_df = group_spellings(blank_words_df, min_length=0)
    assert (
        grouped_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and grouped_df.isEmpty()
    )


def test_dominance_must_exceed_one_to_prevent_cycles(spark):
    with pytest.raises(ValueError, match="above 1"):
        group_spellings(make_dataframe(spark, [], "word string"), dominance=1)
