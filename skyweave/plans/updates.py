"""Jobs that incrementally update stored results from the image survey's change feed."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.jobs import publishing_job
from skyweave.operators.changes import (
    StoredIndex,
    StoredPairs,
    latest_changes,
    invalid_changes,
    get_initial_objects,
)
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC
from skyweave.session import run_concurrently
from skyweave.sources.batches import BatchFolders
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    read_catalog,
    read_positions,
    read_table,
    table_paths,
)


@publishing_job
def index_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the image survey's stored ``index``.

    The first run in an output directory writes the initial index. Later runs merge the current change feed;
    reapplying previously merged changes is a no-op.
    """
    output = JobOutput(
        spark, output_dir, "index_upsert", table_paths(data_dir, "image_catalog")
    )
    changes_df = read_table(spark, data_dir, "catalog_changes")
    index = StoredIndex(spark, output.path("index"))
    run_concurrently(
        spark,
        lambda: index.start(read_catalog(spark, data_dir, "image")),
        lambda: BatchFolders(
            spark, output.path("quarantine"), keys=["change_id"]
        ).add_unseen(invalid_changes(changes_df)),
    )
    index.merge(changes_df)
    return index.objects()


@publishing_job
def crossmatch_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Apply image survey changes to the stored ``pairs`` and return each pair's change status.

    The first run in an output directory writes the pairs for the original survey. The change feed must
    contain all changes since then; reapplying a change is a no-op.
    """
    input_paths = table_paths(data_dir, "spec_catalog", "image_catalog")
    output = JobOutput(
        spark,
        output_dir,
        "crossmatch_refresh",
        input_paths,
        radius_arcsec=radius_arcsec,
    )
    initial_df, changes_df = run_concurrently(
        spark,
        lambda: materialize(
            get_initial_objects(read_catalog(spark, data_dir, "image"))
        ),
        lambda: materialize(
            latest_changes(read_table(spark, data_dir, "catalog_changes"))
        ),
    )
    stored_pairs = StoredPairs(
        read_positions(spark, data_dir, "spec"), output.path("pairs"), radius_arcsec
    )
    stored_pairs.start(initial_df)
    upserts_df = changes_df.filter("NOT withdrawn").select(*initial_df.columns)
    stored_pairs.refresh(
        initial_df.join(changes_df, "object_id", "left_anti").unionByName(upserts_df),
        changes_df,
    )
    return stored_pairs.history()
