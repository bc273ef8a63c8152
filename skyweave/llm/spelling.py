"""Grouping of rare spelling variants under a more frequent word at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from skyweave.llm.letters import ascii_lower
from skyweave.llm.word_trie import one_edit_pairs
from skyweave.operators.joins import lookup_join
from skyweave.sources.scratch import materialize, materialize_and_clean_up

# Regex character class for A-Z, a-z and the Latin-1 accented letter range.
LETTERS = r"[A-Za-zÀ-ÿ]"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no rows. Texts and words are never truncated, and rows are not deduplicated.
    """
    matches = regexp_extract_all(
        "text", lit(f"(?<!{letters}){letters}{{{max(min_length, 1)},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Group spelling variants in ``word`` that have at least ``min_length`` code points and ``min_count`` occurrences.

    Two such words are *neighbours* if they differ by one inserted, deleted or substituted code point. Returns one row
    per word with:

    - ``n`` and ``n_near``: its occurrence count and number of neighbours;
    - ``form`` and ``form_n``: its most frequent neighbour and that neighbour's count, or null if that count is below
      ``dominance`` times ``n``. Ties are broken by ascending code point order;
    - ``root``: the last word in the chain of ``form`` links, or the word itself if ``form`` is null.

    Null and empty words and all other columns are ignored. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            f"the dominance must be above 1, or two words could be each other's form; got {dominance}"
        )
    counts = (
        occurrences.filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = materialize(counts.filter(col("n") >= min_count))
    neighbours = materialize_and_clean_up(
        words.sparkSession, lambda: _best_neighbours(words, dominance)
    )
    roots = _resolve_roots(
        neighbours.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return (
        words.join(neighbours, "word", "left")
        .join(roots, "word", "left")
        .selectExpr(
            "word",
            "form",
            "nvl(root, word) AS root",
            "n",
            "nvl(n_near, 0) AS n_near",
            "form_n",
        )
    )


def _best_neighbours(words: DataFrame, dominance: float) -> DataFrame:
    """Compute ``n_near``, ``form`` and ``form_n`` for each word with at least one neighbour."""
    pairs = (
        one_edit_pairs(words)
        .join(words, "word")
        .join(words.toDF("neighbour", "neighbour_n"), "neighbour")
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, n, neighbour, neighbour_n, neighbour, neighbour_n, word, n)"
    )
    is_dominant = -col("best.rarity") >= col("n") * dominance
    return (
        symmetric_pairs.toDF("word", "n", "form", "form_n")
        .groupBy("word", "n")
        .agg(
            expr("count(*) AS n_near"),
            expr("min(struct(-form_n AS rarity, form)) AS best"),
        )
        .withColumn("best", when(is_dominant, col("best")))
        .selectExpr("word", "n_near", "best.form", "-best.rarity AS form_n")
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the hops covered in each iteration.

    Counts grow geometrically along a chain, so chains are short and acyclic.
    """
    while True:
        next_hops = materialize(
            lookup_join(edges, edges.toDF("root", "further"), ["root"], "left")
        )
        edges = next_hops.selectExpr("word", "nvl(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return edges
