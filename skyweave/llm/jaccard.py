"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count each shingle's document frequency across the corpus. This defines the global orderings, and most
   documents are pruned immediately because their prefix contains only shingles unique to them.
2. Deduplicate identical sets, so any number of exact duplicates costs the same as one document.
3. Group sets into *families* of likely near-duplicates, and split families into *tiles* of bounded size. A join on
   the prefix tokens of the first ordering yields the candidate family pairs. Document pairs are never shuffled.
4. Process each pair of tiles in one task: intersect the prefix filters of all orderings and verify the remaining
   candidate pairs (:mod:`skyweave.llm.prefix_filter`).
5. For large groups of texts that share a template, do the same with their few differences from the template
   (:mod:`skyweave.llm.edit_filter`), which fits many more sets in a tile.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyweave.llm.counting import KeySpace, map_with_corpus_counts
from skyweave.llm.edit_filter import EDIT_COLUMNS, EditedSets, compute_edits
from skyweave.llm.prefix_filter import (
    SET_COLUMNS,
    ShingleSets,
    ShingledBlock,
    Similarity,
)
from skyweave.llm.tasks import (
    CHUNK_BYTES,
    OutputSchema,
    iter_chunks,
    column_type,
    shuffle_partitions,
)
from skyweave.operators.components import components_by_place
from skyweave.operators.joins import broadcast_if_small, lookup_join, prefix_columns
from skyweave.sources.scratch import materialize, materialize_and_clean_up

TILE_SHINGLES = 1 << 19
TILE_SETS = 1 << 10
TILE_EDITED_SETS = 1 << 14

_CONTENT = ("set_id", "n_shingles", "shingles", "grades")
_EDITS = ("set_id", "linked", "n_shingles", "distance", "edits", "edit_grades")
_HEAP_COLUMNS = (
    f"set_id binary, anchor binary, family bigint, linked boolean, {EDIT_COLUMNS}"
)
_BYTES_PER_WORD = 6
# Hash collisions only overestimate shingle frequencies, which can slow the join but never drops a link.
_FREQUENCY_ERROR_BITS = 10

# Finds the links within a pair of tiles, given their rows and the left and right row indices.
_LinkFinder = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterator[tuple[int, int, float]]
]


class JaccardJoin:
    """Find near-duplicates in ``docs``. Words are compared with A-Z lowercased, shingles by 64-bit fingerprint.

    A text shorter than the shingle size forms a single shingle. A text that is null or has no words never matches,
    even against an identical text. Every row is a document, so repeated rows are duplicates of each other.
    ``doc_id`` may be of any orderable type. Rows with a null id match normally, but a component's id is null only
    if none of its members has an id.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity = Similarity()):
        texts = docs.select("doc_id", "text")
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        shingled_docs = map_with_corpus_counts(
            texts,
            [KeySpace.with_error(n_bytes // _BYTES_PER_WORD, _FREQUENCY_ERROR_BITS)],
            lambda rows: ShingledBlock(rows["text"], similarity),
            lambda rows, block, counts: {"doc_id": rows["doc_id"]}
            | block.describe(*counts),
            f"doc_id {column_type(texts, 'doc_id')}, {SET_COLUMNS}",
        )
        self._similarity = similarity
        self._rows = materialize(shingled_docs)
        set_attributes = (
            first(name).alias(name) for name in ("family", "typicality", *_CONTENT[1:])
        )
        self._sets = materialize(
            self._rows.filter("set_id IS NOT NULL")
            .groupBy("set_id")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("n_docs"),
                *set_attributes,
            )
        ).withColumn("load", greatest("n_shingles", lit(TILE_SHINGLES // TILE_SETS)))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component,
        including its own) and ``component_size``.

        Members of an oversized family that match the same anchor are not compared with each other, so the cost of a
        near-duplicate group is linear in its size. Sets that narrowly miss the anchor are compared with the group
        using only their edits.
        """
        neighbours = self._neighbouring_families()
        anchored_sets = self._heaped_sets(neighbours)
        sets = self._sets.join(
            broadcast_if_small(anchored_sets.select("set_id", "anchor")),
            "set_id",
            "left",
        )
        links = self._set_links(sets, neighbours, spanning=True)
        if not anchored_sets.filter("NOT linked").isEmpty():
            links = links.union(
                _find_anchor_group_links(anchored_sets, self._similarity)
            )
        links = links.drop("jaccard").union(
            anchored_sets.filter("linked").select("set_id", "anchor", "family")
        )
        labelled = self._sets.join(
            components_by_place(links).toDF("set_id", "root"), "set_id", "left"
        )
        labelled = labelled.selectExpr(
            "set_id", "doc_id", "n_docs", "coalesce(root, set_id) AS root"
        )
        component_stats = labelled.groupBy("root").agg(F.min("doc_id"), F.sum("n_docs"))
        set_components = lookup_join(
            labelled.select("set_id", "root"), component_stats, ["root"]
        ).drop("root")
        docs = self._rows.select("doc_id", "n_shingles", "set_id")
        doc_components = lookup_join(
            docs.filter("set_id IS NOT NULL"), set_components, ["set_id"]
        ).drop("set_id")
        singletons = docs.filter("set_id IS NULL").select(
            "doc_id", "n_shingles", "doc_id", lit(1)
        )
        return doc_components.union(singletons).toDF(
            "doc_id", "n_shingles", "component_id", "component_size"
        )

    def representatives(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the minimum id with an identical shingle set."""
        docs = self._rows.select("doc_id", "set_id")
        representative_ids = self._sets.selectExpr(
            "set_id", "doc_id AS representative_id"
        )
        mapped_docs = lookup_join(
            docs.filter("set_id IS NOT NULL"), representative_ids, ["set_id"]
        ).drop("set_id")
        return mapped_docs.union(
            docs.filter("set_id IS NULL").select("doc_id", "doc_id")
        )

    def links(self) -> DataFrame:
        """Return every matching pair of representatives as ``left_id``, ``right_id`` and ``jaccard``.

        The output is quadratic in the size of a near-duplicate group. Use :meth:`components` if groups are enough.
        """
        sets = self._sets.withColumn("anchor", lit(None).cast("binary"))
        links = self._set_links(sets, self._neighbouring_families(), spanning=False)
        for endpoint in "uv":
            links = links.join(
                self._sets.selectExpr(
                    f"set_id AS {endpoint}", f"doc_id AS {endpoint}_id"
                ),
                endpoint,
            )
        return links.selectExpr(
            "least(u_id, v_id) AS left_id",
            "greatest(u_id, v_id) AS right_id",
            "jaccard",
        )

    def _neighbouring_families(self) -> DataFrame:
        """Return the pairs ``left_family`` < ``right_family`` that share a prefix token under the first ordering."""
        output = OutputSchema(self._sets.sparkSession, "token bigint, family bigint")
        similarity = self._similarity

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_chunks(batches, "shingles", CHUNK_BYTES):
                tokens, offsets = ShingleSets(rows, similarity).prefixes(order=0)
                families = np.repeat(rows["family"].to_numpy(), np.diff(offsets))
                yield output.batch({"token": tokens.view(np.int64), "family": families})

        postings = (
            self._sets.select("family", *_CONTENT[1:])
            .mapInArrow(emit_postings, output.schema)
            .distinct()
        )
        return materialize_and_clean_up(
            postings.sparkSession,
            lambda: _candidate_family_pairs(materialize(postings)),
        )

    def _heaped_sets(self, neighbours: DataFrame) -> DataFrame:
        """Return ``_HEAP_COLUMNS`` for the sets that are similar to their anchor, in families larger than a tile.

        The anchor is the most typical set of the largest family among a family and its neighbours, so the families
        of one near-duplicate group select the same anchor.
        """
        most_typical_set = F.max(struct("typicality", "set_id"))["set_id"].alias(
            "set_id"
        )
        oversized = self._sets.groupBy("family").agg(
            F.sum("load").alias("load"), most_typical_set
        )
        oversized = materialize(oversized.filter(col("load") > TILE_SHINGLES))
        if not (n_oversized := oversized.count()):
            return oversized.sparkSession.createDataFrame([], _HEAP_COLUMNS).limit(0)
        adjacency = neighbours.union(neighbours.select("right_family", "left_family"))
        adjacency = adjacency.union(oversized.select("family", "family")).toDF(
            "own", "family"
        )
        anchor_ids = adjacency.join(oversized.selectExpr("family AS own"), "own").join(
            oversized, "family"
        )
        anchor_ids = anchor_ids.groupBy("own").agg(
            F.max(struct("load", "set_id"))["set_id"].alias("set_id")
        )
        anchors = self._sets.join(broadcast_if_small(anchor_ids, n_oversized), "set_id")
        anchors = anchors.select(
            col("own").alias("family"), struct(*_CONTENT).alias("anchor")
        )
        members = self._sets.join(
            broadcast_if_small(oversized, n_oversized), "family", "semi"
        ).select("family", *_CONTENT)
        return materialize(
            _filter_near_anchor(
                lookup_join(members, anchors, ["family"]), self._similarity
            )
        )

    def _set_links(
        self, sets: DataFrame, neighbours: DataFrame, spanning: bool
    ) -> DataFrame:
        similarity = self._similarity
        return _find_tile_links(
            sets,
            _CONTENT,
            lambda rows, left, right: ShingleSets(rows, similarity).links(
                left, right, spanning
            ),
            neighbours,
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the minimum ``doc_id`` in each near-duplicate group.

    Null ids sort last. Of rows with the same id and text, only one is kept. Texts without words are always kept.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    rows = docs.select(struct("*").alias("row"), row_key.alias("doc_id"), "text")
    duplicates = materialize_and_clean_up(
        docs.sparkSession,
        lambda: JaccardJoin(rows, similarity).components().filter("component_size > 1"),
    )
    singletons = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    canonical = rows.join(
        broadcast_if_small(duplicates.filter("doc_id = component_id").select("doc_id")),
        "doc_id",
        "semi",
    )
    return singletons.select("row.*").union(
        canonical.drop("text").dropDuplicates(["doc_id"]).select("row.*")
    )


def _candidate_family_pairs(postings: DataFrame) -> DataFrame:
    """Self-join materialized postings into family pairs. Frequent tokens are salted to spread them across tasks."""
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    postings = lookup_join(
        postings,
        shared_tokens.selectExpr("token", f"ceil(count / {TILE_SETS}) AS n_lots"),
        ["token"],
    )
    left, right = (
        postings.selectExpr(
            "token",
            f"family AS {side}_family",
            f"pmod(xxhash64(family), n_lots) AS {side}_lot",
            f"explode(sequence(0L, n_lots - 1)) AS {other_side}_lot",
        )
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    join_keys = ["token", "left_lot", "right_lot"]
    pairs = left.repartition(shuffle_partitions(left.sparkSession), *join_keys).join(
        right.hint("merge"), join_keys
    )
    return (
        pairs.filter("left_family < right_family")
        .select("left_family", "right_family")
        .distinct()
    )


def _filter_near_anchor(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the sets that match their ``anchor`` (``linked``) or have at most half as many edits as shared shingles."""
    output = OutputSchema(members.sparkSession, _HEAP_COLUMNS)

    def compare_to_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "shingles", CHUNK_BYTES):
            for family in chunk["family"].unique():
                rows = chunk.filter(pc.equal(chunk["family"], family))
                anchor_cols, member_cols = (
                    rows["anchor"][:1].flatten(),
                    rows.select(_CONTENT).columns,
                )
                combined = pa.record_batch(
                    [pa.concat_arrays(pair) for pair in zip(anchor_cols, member_cols)],
                    names=_CONTENT,
                )
                links = ShingleSets(combined, similarity).links(
                    np.arange(1), np.arange(1, len(combined)), spanning=False
                )
                is_linked = np.isin(
                    np.arange(1, len(combined)),
                    [member_index for _, member_index, _ in links],
                )
                edits = compute_edits(rows, combined[:1])
                n_edits, n_shared = (
                    pc.binary_length(grades).to_numpy()
                    for grades in (edits["edit_grades"], rows["grades"])
                )
                id_cols = {
                    "set_id": rows["set_id"],
                    "anchor": rows["anchor"].field("set_id"),
                    "family": rows["family"],
                }
                yield output.batch(id_cols | edits | {"linked": is_linked}).filter(
                    is_linked | (2 * n_edits <= n_shared)
                )

    return members.mapInArrow(compare_to_anchor, output.schema)


def _find_anchor_group_links(
    anchored_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the links in each anchor group that links to the anchor do not cover. Each group is tiled as one family."""

    def find_links(
        rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        return EditedSets(rows, similarity).links(
            left, right, rows["linked"].to_numpy(zero_copy_only=False)
        )

    load = greatest(
        length("edit_grades"), lit(max(1, TILE_SHINGLES // TILE_EDITED_SETS))
    )
    tiling_cols = {
        "family": xxhash64("anchor"),
        "anchor": when(col("linked"), col("anchor")),
        "load": load,
    }
    return _find_tile_links(anchored_sets.withColumns(tiling_cols), _EDITS, find_links)


def _find_tile_links(
    sets: DataFrame,
    content: Sequence[str],
    find: _LinkFinder,
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """Find links (``u``, ``v``, ``place``, ``jaccard``) within families and between neighbouring families."""
    part_stats = sets.groupBy("family", "anchor").agg(
        F.sum("load").alias("load"), count("*").alias("n_sets")
    )
    n_tiles = least(ceil(col("load") / TILE_SHINGLES), "n_sets")
    parts = materialize(part_stats.withColumn("n_tiles", n_tiles).drop("load"))
    self_pairs = parts.selectExpr(
        "family AS left_family", "family AS right_family"
    ).distinct()
    tile_pairs = materialize(
        _assign_tile_pairs(
            parts, self_pairs if neighbours is None else self_pairs.union(neighbours)
        )
    )

    tile_counts = broadcast_if_small(
        parts.select(struct("family", "anchor").alias("part"), "n_tiles")
    )
    tiled_sets = sets.withColumn("part", struct("family", "anchor")).join(
        tile_counts, "part"
    )
    tile = _tile("family", "anchor", pmod(xxhash64("set_id"), "n_tiles"))
    tiled_sets = tiled_sets.select(tile.alias("tile"), "family", *content).join(
        broadcast_if_small(tile_pairs), "tile"
    )
    return _joined_in_tiles(tiled_sets, find)


def _joined_in_tiles(placed: DataFrame, find: _LinkFinder) -> DataFrame:
    """Filter and verify the candidate set pairs within each pair of tiles."""
    output = OutputSchema(
        placed.sparkSession, "u binary, v binary, place bigint, jaccard double"
    )

    def join_tile_pair(tiles: pa.Table) -> pa.Table:
        (rows,) = (
            tiles.sort_by([("tile", "ascending"), ("set_id", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        tile_ids = rows["tile"].to_numpy()
        left = np.flatnonzero(tile_ids == tile_ids[0])
        right = np.flatnonzero(tile_ids == tile_ids[-1])
        if not (links := list(find(rows, left, right))):
            return output.table()
        sources, targets, jaccard = map(np.array, zip(*links))
        set_ids = rows["set_id"]
        families = rows["family"].take(sources)
        return output.table(
            {
                "u": set_ids.take(sources),
                "v": set_ids.take(targets),
                "place": families,
                "jaccard": jaccard,
            }
        )

    return placed.groupBy("left_tile", "right_tile").applyInArrow(
        join_tile_pair, output.schema
    )


def _tile(family: str, anchor: str, number: Column | str) -> Column:
    return xxhash64(family, anchor, number)


def _assign_tile_pairs(parts: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Map each ``tile`` to the tile pairs it belongs to. A family's parts are its anchored and unanchored sets."""
    pairs = family_pairs.join(prefix_columns(parts, "left"), "left_family").join(
        prefix_columns(parts, "right"), "right_family"
    )
    same_part = expr("left_family = right_family AND left_anchor <=> right_anchor")
    return (
        pairs.filter(
            "left_anchor IS NULL OR left_family <> right_family AND NOT left_anchor <=> right_anchor"
        )
        .filter(~same_part | (col("left_n_sets") > 1))
        .withColumn("left", expr("explode(sequence(0L, left_n_tiles - 1))"))
        .withColumn(
            "right",
            explode(
                sequence(col("left") * same_part.cast("int"), col("right_n_tiles") - 1)
            ),
        )
        .select(
            *(
                _tile(f"{side}_family", f"{side}_anchor", side).alias(f"{side}_tile")
                for side in ("left", "right")
            )
        )
        .withColumn(
            "tile", expr("explode(array_distinct(array(left_tile, right_tile)))")
        )
    )
