"""Find all word pairs at edit distance 1 by traversing a trie stored as an edge table.

The frontier is a table of states: a ``word`` has consumed ``position`` characters and reached a ``node`` with 0 or 1
``edits``. Joining it to the outgoing edges of those nodes gives the next frontier, and a state that reaches a leaf
with one edit has found a neighbour. Three optimisations keep the frontier to a small multiple of the vocabulary size:

- There is one trie per word length and direction. An edit falls in one half of a word, so the other half matches
  exactly and traversal starts below it, where the branching factor is low (Mihov and Schulz, 2004).
- Each pair is found from one side only: by deleting from the longer word, or by substituting a greater character.
- Edges are path-compressed up to the next branch, so depth depends on the number of branches, not on word length.

A node is keyed by its ``trie`` (the word length, negative if reversed) and its prefix, so no hashing is needed. It has
at most one outgoing edge per character of the alphabet, regardless of how many states reach it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.numeric import with_pushdown_barrier
from skyweave.operators.joins import union_all
from skyweave.sources.scratch import materialize

_NODE = ["trie", "node"]
_AT_LEAF = "length(node) = abs(trie)"
_IS_LONGER = "length(word) > abs(trie)"
_UNREAD = "substring(word, position + 1)"


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the unique pairs (``word``, ``neighbour``) that differ by one inserted, deleted or substituted code point.

    The ``word`` column of ``words`` must contain distinct, non-null strings.
    """
    frontier = materialize(_starts(words))
    leaf_states = []
    while True:
        leaf_states.append(frontier.filter(_AT_LEAF))
        active_states = frontier.filter(f"NOT {_AT_LEAF}")
        if active_states.isEmpty():
            return _extract_neighbour_pairs(union_all(leaf_states))
        frontier = materialize(
            _advance(active_states, _build_trie_edges(active_states))
        )


def _starts(words: DataFrame) -> DataFrame:
    """Start each word halfway down the forward and reverse tries for its own length and for one character less."""
    tries = "array(length(word), -length(word), length(word) - 1, 1 - length(word))"
    return (
        words.filter("word <> ''")
        .selectExpr("word", f"explode(array_distinct({tries})) AS trie")
        .selectExpr(
            _restore_direction_sql("word"),
            "trie",
            "int(if(trie < 0, 1 - trie, trie) div 2) AS position",
        )
        .selectExpr(
            "word", "position", "trie", "left(word, position) AS node", "0 AS edits"
        )
    )


def _build_trie_edges(frontier: DataFrame) -> DataFrame:
    """Build one level of the tries, with a row for each outgoing edge ``label`` of a node.

    A node's subtree holds the words that reached it in their own trie with no edits. Words with the same next character
    share an edge, labelled with the common prefix of their minimum and maximum suffixes. ``seconds`` is a bitmask of
    the characters that follow that first character.
    """
    return (
        frontier.filter(f"edits = 0 AND NOT {_IS_LONGER}")
        .selectExpr(*_NODE, f"{_UNREAD} AS unread")
        .groupBy(*_NODE, expr("ascii(unread) AS letter"))
        .agg(
            expr("min(unread) AS low"),
            expr("max(unread) AS high"),
            expr("bit_or(shiftleft(1L, ascii(substring(unread, 2, 1)))) AS seconds"),
        )
        .selectExpr(
            *_NODE,
            "letter",
            "seconds",
            f"left(low, {_common_prefix_length_sql('high', 'low')}) AS label",
        )
    )


def _candidate_transitions(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Join states to their outgoing edges, pruning on the first two characters without string comparisons."""
    lookahead_df = frontier.selectExpr(
        "*", f"edits = 0 AND {_IS_LONGER} AS may_delete"
    ).selectExpr(
        *frontier.columns,
        "ascii(substring(word, position + 1, 1)) AS next",
        "if(may_delete, ascii(substring(word, position + 2, 1)), NULL) AS next_if_deleting",
        "ascii(substring(word, position + 2 + int(may_delete), 1)) AS second",
    )
    second_char_matches = "shiftright(seconds, second) & 1 = 1"
    can_edit = "edits = 0 AND nvl(letter = next_if_deleting, letter > next)"
    return lookahead_df.join(edges, _NODE).filter(
        f"if(letter = next, edits = 0 OR {second_char_matches}, {can_edit} AND {second_char_matches})"
    )


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every edge that matches exactly or after editing the first mismatched character."""
    deletion_matches = (
        "startswith(substring(unread, shared + 2), substring(label, shared + 1))"
    )
    substitution_matches = "unread < label AND startswith(substring(unread, shared + 2), substring(label, shared + 2))"
    return (
        _candidate_transitions(frontier, edges)
        .withColumn("unread", expr(_UNREAD))
        .withColumn(
            "shared",
            with_pushdown_barrier(expr(_common_prefix_length_sql("unread", "label"))),
        )
        .withColumn("differs", expr("shared < length(label)"))
        .filter(
            f"NOT differs OR edits = 0 AND if({_IS_LONGER}, {deletion_matches}, {substitution_matches})"
        )
        .selectExpr(
            "word",
            f"position + length(label) + int(differs AND {_IS_LONGER}) AS position",
            "trie",
            "concat(node, label) AS node",
            "edits + int(differs) AS edits",
        )
        .filter("node <> word")
    )


def _extract_neighbour_pairs(leaf_states: DataFrame) -> DataFrame:
    """Convert leaf states to word pairs. A longer word with no edits so far matches by deleting its last character.

    A deletion in the middle leaves both halves equal, so only the forward match is kept.
    """
    pairs = leaf_states.selectExpr(
        "trie", _restore_direction_sql("word"), _restore_direction_sql("node")
    )
    has_forward_match = "startswith(word, left(node, int(length(node) div 2)))"
    return pairs.filter(f"trie >= 0 OR NOT {has_forward_match}").selectExpr(
        "word", "node AS neighbour"
    )


def _restore_direction_sql(text: str) -> str:
    return f"if(trie < 0, reverse({text}), {text}) AS {text}"


def _common_prefix_length_sql(text: str, label: str) -> str:
    """Build SQL for the common prefix length of ``text`` and ``label``. ``text`` must be at least as long."""
    char_matches = f"zip_with(split(left({text}, length({label})), ''), split({label}, ''), (a, b) -> a = b)"
    return f"""CASE WHEN startswith({text}, {label}) THEN length({label})
                    WHEN left({text}, 1) <> left({label}, 1) THEN 0
                    ELSE int(array_position({char_matches}, false)) - 1 END"""
