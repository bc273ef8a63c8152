"""Streaming jobs that update survey products as records and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.jobs import publishing_job
from skyweave.operators.changes import StoredIndex, invalid_changes
from skyweave.operators.crossmatch import same_cell_sql
from skyweave.operators.lookup import (
    COORDINATES,
    lookup_coordinates,
    get_resolved_records,
    get_unresolved_records,
)
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, nearest
from skyweave.operators.shelves import IdSortedStore, RegionPartitionedStore
from skyweave.plans.inputs import SPEC_IMAGE, read_record_coordinates
from skyweave.plans.layout import store_in_groups
from skyweave.plans.matching import summarize_merged_records, merge_matched_records
from skyweave.session import run_concurrently
from skyweave.sources.batches import BatchFolders
from skyweave.sources.datasets import is_published
from skyweave.sources.layout import PARTITION, StoredSurvey
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    read_catalog,
    read_records,
    table_paths,
    normalize_object_ids,
)
from skyweave.streaming.feeds import StreamingJob, Pace


@publishing_job
def stream_matched_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join each incoming spectrum to its image cutout, append the result to ``merged`` and return a summary.

    The image survey is static and is written once with its index. Each batch reads only the index regions it
    overlaps and the partitions that contain its matches.
    Spectra without exactly one catalog row are written to ``quarantine``.
    """
    inputs = table_paths(data_dir, "spec_catalog", "image_catalog", "image_records")
    output = JobOutput(
        spark, output_dir, "stream_matched_load", inputs, radius_arcsec=radius_arcsec
    )

    def get_or_create_image_survey() -> StoredSurvey:
        if is_published(spark, path := output.path("image")):
            return StoredSurvey(spark, path)
        coordinates = read_record_coordinates(spark, data_dir, "image")
        return store_in_groups(
            read_records(spark, data_dir, "image"), coordinates, path
        )

    catalog_df = read_catalog(spark, data_dir, "spec").select("object_id", *COORDINATES)
    images, catalog = run_concurrently(
        spark,
        get_or_create_image_survey,
        lambda: IdSortedStore(output.path("spec_catalog"), catalog_df),
    )
    positions = RegionPartitionedStore(
        spark, output.path("known"), lambda: images.index.drop("object_id")
    )
    merged_store = BatchFolders(spark, output.path("merged"), "healpix")
    quarantine_store = BatchFolders(spark, output.path("quarantine"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spectra = normalize_object_ids(batch_df)
        spec_coords = materialize(
            lookup_coordinates(
                spectra.select("row_id", "object_id"), catalog.for_ids(spectra)
            )
        )
        pairs = nearest(
            get_resolved_records(spec_coords),
            positions.near(spec_coords, radius_arcsec),
            radius_arcsec,
            SPEC_IMAGE,
        )
        pairs = materialize(pairs.filter(same_cell_sql(SPEC_IMAGE)))
        cutouts = images.read(
            pairs.selectExpr(*(f"image_{name} AS {name}" for name in PARTITION))
        )
        records = {"spec": spectra, "image": cutouts.drop(*COORDINATES, *PARTITION)}
        run_concurrently(
            spark,
            lambda: merged_store.add(
                merge_matched_records(pairs, records), batch_id, arranged=True
            ),
            lambda: quarantine_store.add(
                batch_df.join(
                    get_unresolved_records(spec_coords).drop("object_id"), "row_id"
                ),
                batch_id,
            ),
        )

    job = StreamingJob(output, pace)
    job.each_batch("merged", job.feed(data_dir, "spec_records"), process_batch)
    job.run()
    return summarize_merged_records(merged_store.read())


@publishing_job
def stream_index_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge incoming catalog changes into the stored ``index``. Changes may arrive out of order.

    Returns the outcome for each object with a valid change.
    """
    output = JobOutput(
        spark, output_dir, "stream_index_upsert", table_paths(data_dir, "image_catalog")
    )
    index = StoredIndex(spark, output.path("index"))
    index.start(read_catalog(spark, data_dir, "image"))
    job = StreamingJob(output, pace)
    changes = job.feed(data_dir, "catalog_changes")
    job.each_batch("index", index.follow(changes), index.apply, "update")
    job.append("quarantine", invalid_changes(changes).dropDuplicates(["change_id"]))
    job.run()
    return index.outcomes()
