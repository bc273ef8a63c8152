"""Change data capture for a survey: a stored index and stored pairs that handle out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, struct

from skyweave.functions.healpix import NO_CELL, PARTITION_NSIDE, with_cell
from skyweave.functions.sky import is_valid_position, is_valid_position_sql
from skyweave.operators.cells import with_index_cells
from skyweave.operators.joins import first_per_key, union_all
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, nearest
from skyweave.operators.shelves import collect_partition_values
from skyweave.operators.sieve import prefilter_by_keys
from skyweave.session import run_concurrently
from skyweave.sources.batches import BatchFolders
from skyweave.sources.datasets import open_dataset
from skyweave.sources.scratch import materialize

OBJECT_VALUES = ("ra", "decl", "i_cmodel_mag")
_LOCATION_COLUMNS = (
    "object_id",
    "partition_cell",
    "changed_at",
    "change_id",
    "in_catalog",
)
_VALID = (
    f"(change_type = 'delete' OR change_type = 'upsert' AND {is_valid_position_sql()})"
)


def get_initial_objects(catalog: DataFrame) -> DataFrame:
    """Return each object's first catalog row with a valid position."""
    return first_per_key(catalog.filter(is_valid_position()), ["object_id"]).select(
        "object_id", *OBJECT_VALUES
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that can be applied. Deletes are flagged as ``withdrawn`` and have null values."""
    return changes.filter(_VALID).selectExpr(
        "object_id",
        *(
            f"if(change_type = 'delete', NULL, {name}) AS {name}"
            for name in OBJECT_VALUES
        ),
        "change_id",
        "changed_at",
        "change_type = 'delete' AS withdrawn",
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest of the :func:`valid_changes` for each object."""
    return first_per_key(
        valid_changes(changes), ["object_id"], "changed_at DESC, change_id DESC"
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, with a ``reason`` column."""
    reason_sql = "if(change_type = 'upsert', 'unusable_position', 'unknown_change_type') AS reason"
    return changes.filter(f"{_VALID} IS NOT TRUE").selectExpr("*", reason_sql)


def _collect_affected_cells(df: DataFrame, *columns: str) -> list[int]:
    """Collect the partition cells in the given columns. This is safe because the sky has only 3072 of them."""
    return collect_partition_values(df, explode(array(*columns)))


def _with_partition_cells(changes: DataFrame) -> DataFrame:
    """Add cell columns to valid changes. Deletes are assigned to the sentinel partition ``NO_CELL``."""
    return with_index_cells(changes).withColumn(
        "partition_cell", expr(f"if(withdrawn, {NO_CELL}, partition_cell)")
    )


class StoredIndex:
    """An index of one row per object with its latest change, stored in ``cells`` by ``partition_cell``.

    Changes are appended only to the affected cells, where an object's latest row takes precedence. An object that
    moves or is deleted leaves a tombstone in its old cell. Deletes are retained, so that a late-arriving older
    change cannot restore the object.

    Applying a change requires the object's current cell, which is found without scanning any cell. :meth:`merge` looks
    it up in ``ids``, a narrow table sorted by id, and :meth:`follow` keeps it in the state store. Use only one of
    the two methods on a given index.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchFolders(
            spark,
            f"{path}/cells",
            "partition_cell",
            keys=["object_id", "partition_cell"],
        )
        self._ids = BatchFolders(
            spark, f"{path}/ids", keys=["object_id"], sort_by=["object_id"]
        )

    def start(self, catalog: DataFrame) -> None:
        """Write the initial index if it does not exist yet. Call this before applying any change."""
        if self.table.has(0) and self._ids.has(0):
            return
        entries = with_index_cells(get_initial_objects(catalog)).selectExpr(
            "*",
            "bigint(NULL) AS change_id",
            "CAST(NULL AS timestamp_ltz) AS changed_at",
            "false AS withdrawn",
            "true AS in_catalog",
            "false AS moved",
        )
        entries = materialize(entries)
        run_concurrently(
            catalog.sparkSession,
            lambda: self.table.add(entries, batch=0),
            lambda: self._ids.add(entries.select(*_LOCATION_COLUMNS), batch=0),
        )

    def whereabouts(self, df: DataFrame) -> DataFrame:
        """Look up the cell and latest change of each object in a stored DataFrame. May include a few other objects."""
        return self._ids.latest(
            prefilter_by_keys(self._ids.log(), df.select("object_id"))
        )

    def merge(self, changes: DataFrame) -> list[int]:
        """Apply the changes that are newer than the stored state, and return the affected cells."""
        self._note_whereabouts()
        latest = materialize(_with_partition_cells(latest_changes(changes)))
        stored_locations = self.whereabouts(latest).selectExpr(
            "object_id",
            "array(partition_cell) AS cells",
            "struct(changed_at, change_id) AS old_change",
            "in_catalog",
        )
        updates = materialize(
            latest.join(stored_locations, "object_id", "left")
            .filter("old_change IS NULL OR struct(changed_at, change_id) > old_change")
            .withColumn("in_catalog", expr("in_catalog IS TRUE"))
            .drop("old_change")
        )
        if cells := _collect_affected_cells(
            updates.selectExpr("cells[0] AS old", "partition_cell"),
            "old",
            "partition_cell",
        ):
            self._append(updates)
            self._ids.add(updates.select(*_LOCATION_COLUMNS))
        return [cell for cell in cells if cell != NO_CELL]

    def follow(self, changes: DataFrame) -> DataFrame:
        """Convert a change stream into an update stream for :meth:`apply`, with one row per object in each micro-batch.

        An object's state is its latest change and the cells it has been assigned to. The initial index seeds the
        state as a second source of the first micro-batch; later micro-batches read only their own changes.
        """
        initial_reader = self._ids.spark.readStream.schema(
            "object_id bigint, partition_cell bigint, in_catalog boolean"
        )
        indexed = _with_partition_cells(valid_changes(changes))
        change_struct = struct(
            "changed_at",
            "change_id",
            *OBJECT_VALUES,
            "withdrawn",
            "healpix",
            "partition_cell",
        )
        change_events = indexed.select(
            "object_id", "partition_cell", change_struct.alias("change")
        )
        return (
            union_all([change_events, initial_reader.parquet(self._ids.path(0))])
            .groupBy("object_id")
            .agg(
                expr("max(change) AS change"),
                expr("count(in_catalog) > 0 AS in_catalog"),
                expr("collect_set(partition_cell) AS cells"),
            )
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`follow` output. Replayed batches are skipped."""
        changed_objects = updates.filter("change IS NOT NULL").select(
            "object_id", "change.*", "in_catalog", "cells"
        )
        self._append(changed_objects, batch_id + 1)

    def _note_whereabouts(self) -> None:
        """Backfill ``ids`` if the last merge was interrupted after writing ``cells``."""
        if not self._ids.has(last_batch_id := self.table.numbers()[-1]):
            last_batch = open_dataset(self.table.spark, self.table.path(last_batch_id))
            self._ids.add(
                last_batch.filter("NOT moved").select(*_LOCATION_COLUMNS), last_batch_id
            )

    def _append(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Write each object to its current cell, and a tombstone to each of its previous ``cells``."""
        previous_cell = expr("explode(array_remove(cells, partition_cell))")
        tombstones = updates.withColumn("partition_cell", previous_cell).withColumn(
            "moved", lit(True)
        )
        self.table.add(
            updates.withColumn("moved", lit(False)).union(tombstones).drop("cells"),
            batch_id,
        )

    def objects(self) -> DataFrame:
        """Return the current objects, excluding deletes and tombstones."""
        columns = (
            "object_id",
            *OBJECT_VALUES,
            "healpix",
            "partition_cell",
            "change_id",
        )
        return self.table.read().filter("NOT withdrawn AND NOT moved").select(*columns)

    def outcomes(self) -> DataFrame:
        """Return the objects that had a valid change, with their net ``outcome`` relative to the initial index."""
        outcome_sql = """CASE WHEN withdrawn THEN if(in_catalog, 'deleted', 'absent')
                          ELSE if(in_catalog, 'updated', 'inserted') END"""
        changed_objects = self.table.read().filter(
            "change_id IS NOT NULL AND NOT moved"
        )
        return changed_objects.selectExpr(
            "object_id", "change_id", "ra", "decl", f"{outcome_sql} AS outcome"
        )


class StoredPairs:
    """The initial and current nearest object of each spectrum, partitioned by the spectrum's sky cell.

    A refresh appends only the changed pairs. A removed match is stored with a null ``object_id``.
    """

    def __init__(
        self, spec: DataFrame, path: str, radius_arcsec: float = MATCH_RADIUS_ARCSEC
    ) -> None:
        self.spec = spec
        self.radius_arcsec = radius_arcsec
        self.table = BatchFolders(
            spec.sparkSession, path, "partition_cell", keys=["spec_row_id"]
        )

    def start(self, objects: DataFrame) -> None:
        """Write the pairs for the initial objects if they do not exist yet."""
        if not self.table.has(0):
            self.table.add(
                self._pairs(self.spec, objects).selectExpr(
                    "*", "object_id AS old_object_id"
                )
            )

    def refresh(self, objects: DataFrame, changed_objects: DataFrame) -> list[int]:
        """Incrementally update the pairs to reflect ``objects``, and return the affected cells.

        ``changed_objects`` has the id and new position, if any, of each object that may have changed since the last
        refresh. Only spectra that are matched to one of them, or that lie near a new position, are rematched.
        """
        stored_pairs = self.table.read()
        stale_pairs = stored_pairs.join(changed_objects, "object_id", "left_semi")
        candidate_pairs = self._pairs(self.spec, changed_objects)
        affected_ids = union_all([stale_pairs, candidate_pairs]).selectExpr(
            "spec_row_id AS row_id"
        )
        affected_spectra = materialize(
            self.spec.join(affected_ids, "row_id", "left_semi")
        )
        previous_pairs = stored_pairs.join(
            affected_spectra.selectExpr("row_id AS spec_row_id"),
            "spec_row_id",
            "left_semi",
        )
        previous_pairs = previous_pairs.selectExpr(
            "* EXCEPT (object_id, sep_arcsec)", "struct(object_id, sep_arcsec) AS last"
        )
        changed_pairs = materialize(
            self._pairs(affected_spectra, objects)
            .join(previous_pairs, ["spec_row_id", "partition_cell"], "full")
            .filter(
                "struct(last.object_id, last.sep_arcsec) <> struct(object_id, sep_arcsec)"
            )
            .drop("last")
        )
        if cells := _collect_affected_cells(changed_pairs, "partition_cell"):
            self.table.add(changed_pairs)
        return cells

    def history(self) -> DataFrame:
        """Return the initial match, current match and ``status`` of each spectrum that has either match."""
        return (
            self.table.read()
            .filter("coalesce(old_object_id, object_id) IS NOT NULL")
            .selectExpr(
                "spec_row_id",
                "old_object_id",
                "object_id AS new_object_id",
                "sep_arcsec AS new_sep_arcsec",
                """CASE WHEN old_object_id IS NULL THEN 'added' WHEN object_id IS NULL THEN 'removed'
                    WHEN old_object_id = object_id THEN 'kept' ELSE 'replaced' END AS status""",
            )
        )

    def _pairs(self, spec: DataFrame, objects: DataFrame) -> DataFrame:
        positions = objects.selectExpr("object_id AS row_id", "ra", "decl")
        pairs = nearest(spec, positions, self.radius_arcsec, ("spec", "object"))
        return with_cell(
            pairs, PARTITION_NSIDE, "partition_cell", "spec_ra", "spec_decl"
        ).selectExpr(
            "spec_row_id", "object_row_id AS object_id", "sep_arcsec", "partition_cell"
        )
