"""Build a source catalog incrementally from detections, merging sources that later detections connect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from skyweave.operators.components import connected_components
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.linking import with_groups
from skyweave.operators.neighbours import filter_to_nearby_tiles
from skyweave.operators.shelves import (
    collect_partition_values,
    find_nearby_regions,
    with_region,
)
from skyweave.sources.batches import BatchFolders
from skyweave.sources.scratch import materialize

_DETECTION_COLUMNS = ("row_id", "ra", "decl", "observed_at", "region")


class IncrementalSources:
    """A catalog in which each source is a connected component of detections closer than ``link_arcsec``.

    A source's ID is its lowest detection ID. Detections are partitioned by region and stored with their source ID and
    the regions that source spans. Each batch reads the regions it touches, plus those spanned by the sources it
    finds there, and appends only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str, link_arcsec: float) -> None:
        self._link_arcsec = link_arcsec
        self._members = BatchFolders(
            spark, f"{path}/members", "region", keys=["row_id"]
        )
        self._sources = BatchFolders(spark, f"{path}/catalog", keys=["source_id"])

    def add(self, detections: DataFrame, batch: int) -> None:
        """Ingest materialized rows with ``row_id``, ``ra``, ``decl`` and ``observed_at``, ignoring existing IDs."""
        if self._members.has(batch):
            return
        incoming = with_region(detections).select(*_DETECTION_COLUMNS)
        incoming = incoming.selectExpr(
            "*", "row_id AS source_id", "CAST(NULL AS array<bigint>) AS regions"
        )
        members = materialize(
            self._regrouped(incoming, batch)
            if batch > 0
            else with_groups(incoming, self._link_arcsec)
        )
        sources = materialize(
            members.groupBy("group_id").agg(
                expr("min_by(ra, row_id) AS ra"),
                expr("min_by(decl, row_id) AS decl"),
                expr("count(*) AS n_detections"),
                expr("min(observed_at) AS first_seen"),
                expr("max(observed_at) AS last_seen"),
                expr("sort_array(collect_set(region)) AS spanned"),
            )
        )
        member_updates = (
            lookup_join(members, sources.select("group_id", "spanned"), ["group_id"])
            .filter("source_id <> group_id OR regions IS DISTINCT FROM spanned")
            .selectExpr(
                *_DETECTION_COLUMNS, "group_id AS source_id", "spanned AS regions"
            )
        )
        tombstones = members.filter(
            "regions IS NOT NULL AND row_id = source_id AND source_id <> group_id"
        )
        source_updates = [
            sources.drop("spanned").withColumnRenamed("group_id", "source_id"),
            tombstones.select("source_id"),
        ]
        # Write members last: they are the only state read back, so a retried batch starts from the same state.
        self._sources.add(union_all(source_updates), batch)
        self._members.add(member_updates, batch)

    def read(self) -> DataFrame:
        """Return one row per source with its lowest-ID detection's position, detection count and time range."""
        return self._sources.read().filter("n_detections IS NOT NULL")

    def _regrouped(self, incoming: DataFrame, batch: int) -> DataFrame:
        """Return the new detections and all members of nearby sources, with a recomputed ``group_id``."""
        region_members = self._members.read(
            find_nearby_regions(incoming, self._link_arcsec)
        )
        nearby = materialize(
            filter_to_nearby_tiles(
                region_members, incoming, self._link_arcsec, tile_arcsec=0
            )
        )
        incoming = incoming.join(nearby, "row_id", "left_anti")
        grouped = with_groups(
            materialize(incoming.unionByName(nearby)), self._link_arcsec
        )
        edges = grouped.selectExpr("source_id AS u", "group_id AS v", "ra", "decl")
        source_members = self._members.read(
            collect_partition_values(nearby, explode("regions"))
        )
        candidates = incoming.unionByName(source_members)
        return lookup_join(
            candidates,
            connected_components(edges).toDF("source_id", "group_id"),
            ["source_id"],
        )
