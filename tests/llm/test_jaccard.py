"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyweave.llm import counting, jaccard
from skyweave.llm.edit_filter import EditedSets, compute_edits
from skyweave.llm.jaccard import JaccardJoin, drop_near_duplicates
from skyweave.llm.prefix_filter import ShingleSets, ShingledBlock, Similarity
from skyweave.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
    make_vocabulary,
    with_edge_case_rows,
    split_into_words,
)


def get_shingles(text, size):
    words = split_into_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_edges(sets, threshold):
    exact_threshold = Fraction(str(threshold))
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if sets[i]
        and len(sets[i] & sets[j]) >= exact_threshold * len(sets[i] | sets[j])
    ]


def brute_force_components(rows, similarity):
    sets = [get_shingles(text, similarity.shingle_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in brute_force_edges(sets, similarity.threshold):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    labels = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), label, len(component))
        for row, shingles, label, component in zip(rows, sets, labels, components)
    ]


def make_near_duplicates(seed):
    """Generate near-duplicates (a large cluster, a chain, small clusters), exact duplicates and boilerplate texts."""
    rng = random.Random(seed)
    words = make_vocabulary(300)
    texts = []

    def mutate(text, n_edits):
        tokens = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = rng.choices(
                words[:3], k=rng.randint(0, 1)
            )
        return " ".join(tokens)

    base_text = make_random_text(rng, words, 120)
    boilerplate = make_random_text(rng, words, 40)
    texts += [mutate(base_text, rng.randint(0, 5)) for _ in range(120)]
    texts += [make_random_text(rng, words, 100)]
    for _ in range(30):
        texts.append(mutate(texts[-1], 1))
    for original in (
        make_random_text(rng, words, rng.randint(8, 150)) for _ in range(25)
    ):
        texts += [mutate(original, rng.randint(0, 3)) for _ in range(3)]
    texts += [
        f"{boilerplate} {make_random_text(rng, words, rng.randint(0, 12))}"
        for _ in range(30)
    ]
    return texts + ["ONE", "two\twords", "", None, "again " * 7]


def make_template_variants(seed, count, n_words=80):
    """Generate variants of one template, each with a few words deleted or replaced by unique or shared words."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = [f"fixed{pos}" for pos in range(n_words)]
        for pos in rng.sample(range(0, n_words, 3), rng.randint(1 + seed % 2, 4)):
            words[pos] = rng.choice(["", "usual", f"own{i}at{pos}"])
        texts.append(" ".join(words))
    return texts


def find_components(edges, n_nodes):
    labels = list(range(n_nodes))
    for i, j, *_ in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(params=["roomy", "cramped"])
def tiles(request, monkeypatch):
    """Run a test with the default block and tile sizes, then with sizes small enough to split every family."""
    if request.param == "cramped":
        monkeypatch.setattr(counting, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(jaccard, "TILE_SHINGLES", 900)
        monkeypatch.setattr(jaccard, "TILE_SETS", 10)


@pytest.mark.parametrize("similarity", [Similarity(3, 0.9), Similarity(5, 0.8)])
def test_components_match_brute_force(spark, tiles, similarity):
    rows = with_edge_case_rows(make_near_duplicates(similarity.shingle_words))
    actual = JaccardJoin(documents(spark, rows), similarity).components().collect()
    assert sort_rows(actual) == sort_rows(brute_force_components(rows, similarity))


def test_templated_texts_join_on_edits_and_shuffle_few_full_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 900)
    monkeypatch.setattr(jaccard, "TILE_SETS", 2)
    shuffled_row_counts = {}
    original_join = jaccard._joined_in_tiles

    def join_spy(tiled_df, find_edges):
        shuffled_row_counts["edits" in tiled_df.columns] = tiled_df.count()
        return original_join(tiled_df, find_edges)

    monkeypatch.setattr(jaccard, "_joined_in_tiles", join_spy)
    rows = list(enumerate(make_template_variants(1, 500)))
    similarity = Similarity(3, 0.9)
    actual = JaccardJoin(documents(spark, rows), similarity).components().collect()
    assert sort_rows(actual) == sort_rows(brute_force_components(rows, similarity))
    assert shuffled_row_counts[True] > 0 and shuffled_row_counts[False] < 10 * len(rows)


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 0.9), Similarity(5, 0.8), Similarity(1, 0.95), Similarity(2, 1)],
)
@pytest.mark.parametrize("seed", range(6))
def test_edit_filter_components_match_brute_force_for_any_template(similarity, seed):
    texts = list(dict.fromkeys(make_template_variants(seed, 150)))
    block = ShingledBlock(pa.array(texts), similarity)
    batch = pa.record_batch(
        block.describe(block.tallies[0].counts + (similarity.threshold == 1))
    )
    texts = [text for text, set_id in zip(texts, batch["set_id"]) if set_id.is_valid]
    rows = batch.drop_null()
    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    edited_sets = EditedSets(
        pa.record_batch(compute_edits(rows, rows[seed : seed + 1])), similarity
    )
    indices = np.arange(len(rows))
    false_mask = np.zeros(len(rows), bool)
    edges = list(edited_sets.links(indices, indices, false_mask))
    expected = brute_force_edges(sets, similarity.threshold)
    assert all(
        score == len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        for i, j, score in edges
    )
    assert find_components(edges, len(rows)) == find_components(expected, len(rows))
    bipartite_labels = find_components(
        edited_sets.links(indices[::2], indices[1::2], false_mask), len(rows)
    )
    assert all(
        bipartite_labels[i] == bipartite_labels[j] for i, j in expected if (i + j) % 2
    )


def test_splitting_frequent_token_preserves_all_candidate_family_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 7)
    postings_df = spark.range(63).selectExpr(
        "greatest(id div 2, 29) AS token", "id AS family"
    )
    actual = sorted(map(tuple, jaccard._candidate_family_pairs(postings_df).collect()))
    assert actual == [*combinations(range(60), 2), (60, 61)]


def test_finds_all_edges_between_distinct_sets(spark, tiles):
    texts = make_near_duplicates(7)
    sets = [get_shingles(text, 5) for text in texts]
    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    join = JaccardJoin(documents(spark, list(enumerate(texts))))
    assert sorted(map(tuple, join.representatives().collect())) == list(
        enumerate(representatives)
    )
    pairs = [
        (i, j)
        for i, j in brute_force_edges(sets, 0.8)
        if (representatives[i], representatives[j]) == (i, j)
    ]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in pairs
    ]
    assert sorted(map(tuple, join.links().collect())) == expected


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    actual = (
        JaccardJoin(documents(spark, rows), Similarity(1, 0.9)).components().collect()
    )
    assert sorted((row.doc_id, row.component_id) for row in actual) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_each_extra_ordering_prunes_candidates_without_losing_edges():
    rng, words = random.Random(8), make_vocabulary(25)
    texts = [make_random_text(rng, words, 25) for _ in range(150)]
    edges = brute_force_edges([get_shingles(text, 1) for text in texts], 0.8)
    indices = np.arange(150)
    candidate_counts = []
    for similarity in (Similarity(1, 0.8, n_orders) for n_orders in (1, 2, 3)):
        block = ShingledBlock(pa.array(texts), similarity)
        sets = ShingleSets(
            pa.record_batch(block.describe(block.tallies[0].counts)), similarity
        )
        candidate_mask = sets.candidates(indices, indices)
        assert edges and all(candidate_mask[edge] for edge in edges)
        candidate_counts.append(candidate_mask.sum())
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b c d e f"),
        (3, "a b c d e f"),
        (None, "A b c d e f"),
        (4, "a b c d e  f"),
    ]
    rows += [(3, "other"), (5, None), (6, "")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[0], *rows[4:]]
    )


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_near_duplicate_groups_match_brute_force(spark, tiny_tables):
    rows = [
        (document["doc_id"], document["text"])
        for document in read_table_rows(tiny_tables, "documents")
    ]
    actual = near_duplicate_groups(spark, tiny_tables).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_components(rows, Similarity(3, 0.9))
    )
