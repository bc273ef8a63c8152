"""Streaming jobs over camera detections. Redelivered detections are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from skyweave.functions.numeric import finite_or_null_sql, is_finite_sql
from skyweave.functions.sky import (
    is_invalid_position,
    is_valid_position,
    is_valid_position_sql,
)
from skyweave.jobs import publishing_job
from skyweave.operators.growing import IncrementalSources
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.neighbours import MATCH_RADIUS_ARCSEC, nearest, pairs_within
from skyweave.operators.shelves import RegionPartitionedStore, collect_partition_values
from skyweave.session import run_concurrently
from skyweave.sources.batches import BatchFolders
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import read_positions, table_paths
from skyweave.streaming.feeds import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    StreamingJob,
    Pace,
    prepare_stream_source,
    night_sql,
)

_DELAY_MICROS = "(unix_micros(received_at) - unix_micros(observed_at))"


class ReferenceCatalog:
    """The image catalog, written once and partitioned by sky region so each batch reads only the regions it needs."""

    def __init__(self, output: JobOutput, data_dir: str, radius_arcsec: float) -> None:
        spark = output.spark
        self._radius_arcsec = radius_arcsec
        path = output.path("known")
        self._catalog = RegionPartitionedStore(
            spark, path, lambda: read_positions(spark, data_dir, "image", "object_id")
        )

    def identify(self, detections: DataFrame) -> DataFrame:
        """Add ``image_row_id``, ``object_id`` and ``sep_arcsec`` of the nearest catalog object, if any."""
        positions = detections.selectExpr("detection_id AS row_id", "ra", "decl")
        candidates = self._catalog.near(positions, self._radius_arcsec)
        matches = nearest(
            positions.distinct(),
            candidates,
            self._radius_arcsec,
            ("detection", "image"),
        ).selectExpr(
            "detection_row_id AS detection_id",
            "image_row_id",
            "image_object_id AS object_id",
            "sep_arcsec",
        )
        return detections.join(matches, "detection_id", "left")


def _output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_name: str,
    radius_arcsec: float,
) -> JobOutput:
    return JobOutput(
        spark,
        output_dir,
        job_name,
        table_paths(data_dir, "image_catalog"),
        radius_arcsec=radius_arcsec,
    )


def _deduplicate_and_match(
    job: StreamingJob, data_dir: str, radius_arcsec: float
) -> DataFrame:
    """Match detections to their nearest catalog object and deduplicate them. Seen IDs are kept in the state store."""
    catalog = ReferenceCatalog(job.output, data_dir, radius_arcsec)
    added_columns_ddl = "image_row_id bigint, object_id bigint, sep_arcsec double"
    enriched = job.through(
        "identified",
        job.feed(data_dir, "detections"),
        catalog.identify,
        added_columns_ddl,
    )
    return enriched.dropDuplicates(["detection_id"])


@publishing_job
def stream_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each detection to ``matches`` with its nearest catalog object, or flagged ``is_new`` if unmatched."""
    job = StreamingJob(
        _output(spark, data_dir, output_dir, "stream_match", radius_arcsec), pace
    )
    rejected = (
        job.feed(data_dir, "detections")
        .filter(is_invalid_position())
        .dropDuplicates(["detection_id"])
    )
    job.append("quarantine", rejected.withColumn("reason", lit("unusable_position")))
    matches = _deduplicate_and_match(job, data_dir, radius_arcsec).filter(
        is_valid_position()
    )
    columns = ("detection_id", "observed_at", "image_row_id", "object_id", "sep_arcsec")
    job.append(
        "matches", matches.selectExpr(*columns, "image_row_id IS NULL AS is_new")
    )
    job.run()
    return job.appended("matches")


@publishing_job
def stream_new_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    pace: Pace = Pace(),
    archive_batches: int = 3,
) -> DataFrame:
    """Incrementally build a ``sources`` catalog from detections that match no known object.

    A source is a connected component of detections less than the radius apart, so a late detection can merge
    existing sources. Each source takes the ID and position of its lowest ``detection_id``. A single-file input is
    replayed in ``archive_batches`` micro-batches.
    """
    output = _output(spark, data_dir, output_dir, "stream_new_sources", radius_arcsec)
    catalog, (input_dir, pace) = run_concurrently(
        spark,
        lambda: ReferenceCatalog(output, data_dir, radius_arcsec),
        lambda: prepare_stream_source(
            output, data_dir, "detections", archive_batches, pace
        ),
    )
    sources = IncrementalSources(spark, output.path("sources"), radius_arcsec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmatched = catalog.identify(batch_df.filter(is_valid_position())).filter(
            "image_row_id IS NULL"
        )
        detections = unmatched.selectExpr(
            "detection_id AS row_id", "ra", "decl", "observed_at"
        )
        sources.add(materialize(detections.distinct()), batch_id)

    job = StreamingJob(output, pace)
    job.each_batch("sources", job.feed(input_dir, "detections"), process_batch)
    job.run()
    return sources.read()


@publishing_job
def stream_nightly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a ``report`` of total, late (over an hour), unusable and matched detections per night and camera."""
    job = StreamingJob(
        _output(spark, data_dir, output_dir, "stream_nightly_report", radius_arcsec),
        pace,
    )
    totals = (
        _deduplicate_and_match(job, data_dir, radius_arcsec)
        .groupBy(expr(f"{night_sql()} AS night"), "camera")
        .agg(
            expr("count(*) AS n_detections"),
            expr(f"count_if({_DELAY_MICROS} > {MICROS_PER_HOUR}) AS n_late"),
            expr(f"count_if({is_valid_position_sql()} IS NOT TRUE) AS n_unusable"),
            expr("count(sep_arcsec) AS n_matched"),
            expr("avg(sep_arcsec) AS mean_sep_arcsec"),
        )
    )
    report = job.keep_current("report", totals, ["night", "camera"])
    job.run()
    return report.read()


@publishing_job
def stream_object_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a ``history`` per catalog object and band: detection count, first and last seen, and magnitudes."""
    job = StreamingJob(
        _output(spark, data_dir, output_dir, "stream_object_history", radius_arcsec),
        pace,
    )
    summaries = (
        _deduplicate_and_match(job, data_dir, radius_arcsec)
        .filter("object_id IS NOT NULL")
        .groupBy("object_id", expr("coalesce(band, '') AS band"))
        .agg(
            expr("count(*) AS n_detections"),
            expr("min(observed_at) AS first_seen"),
            expr("max(observed_at) AS last_seen"),
            expr(f"avg({finite_or_null_sql('mag')}) AS mean_mag"),
            expr(
                f"max(if({is_finite_sql('mag')}, struct(observed_at, detection_id, mag), NULL)).mag AS last_mag"
            ),
        )
    )
    history = job.keep_current("history", summaries, ["object_id", "band"])
    job.run()
    return history.read()


@publishing_job
def stream_coincidences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    max_gap_seconds: int = 600,
    max_delay_hours: int = 24,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append to ``pairs`` every pair of detections from different cameras that are close in position and time.

    Late detections are filtered by their own delay, regardless of file arrival order. Accepted detections are
    stored in ``seen``, partitioned by night, so each batch reads only the partitions it needs.
    """
    limits = {
        "radius_arcsec": radius_arcsec,
        "gap_seconds": max_gap_seconds,
        "delay_hours": max_delay_hours,
    }
    output = JobOutput(spark, output_dir, "stream_coincidences", **limits)
    seen_store = BatchFolders(spark, output.path("seen"), "night")
    pair_store = BatchFolders(spark, output.path("pairs"))
    nights = expr(
        f"explode(sequence({night_sql(-max_gap_seconds)}, {night_sql(max_gap_seconds)}))"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the pairs before adding the batch to ``seen``, so a replayed batch never reads itself back as history.
        if not pair_store.has(batch_id):
            history_df = (
                seen_store.read(collect_partition_values(batch_df, nights))
                if seen_store.numbers()
                else batch_df.limit(0)
            )
            pair_store.add(
                find_coincidences(batch_df, history_df, radius_arcsec, max_gap_seconds),
                batch_id,
            )
        seen_store.add(batch_df, batch_id)

    job = StreamingJob(output, pace)
    on_time = job.feed(data_dir, "detections").filter(
        f"{_DELAY_MICROS} <= {max_delay_hours * MICROS_PER_HOUR}"
    )
    columns = (
        "detection_id",
        "observed_at",
        "camera",
        "ra",
        "decl",
        f"{night_sql()} AS night",
    )
    job.each_batch(
        "pairs",
        on_time.filter(is_valid_position())
        .selectExpr(*columns)
        .dropDuplicates(["detection_id"]),
        process_batch,
    )
    job.run()
    return pair_store.read()


def find_coincidences(
    batch_df: DataFrame,
    history_df: DataFrame,
    radius_arcsec: float,
    max_gap_seconds: int,
) -> DataFrame:
    """Return the unique coincident pairs with at least one detection in ``batch_df``.

    The spatial join is keyed by time bucket and target camera. This avoids comparing a frequently observed object
    with its entire history or with detections from the same camera.
    """
    gap_micros = max_gap_seconds * MICROS_PER_SECOND
    bucket_micros = max(4 * gap_micros, 1)
    columns = (
        "detection_id AS row_id",
        "ra",
        "decl",
        "camera",
        "unix_micros(observed_at) AS micros",
    )
    probes = batch_df.selectExpr(*columns).selectExpr(
        "*",
        f"explode(sequence((micros - {gap_micros}) div {bucket_micros}, (micros + {gap_micros}) div {bucket_micros})) AS slot",
    )
    candidates = union_all(
        [
            batch_df.selectExpr(*columns, "true AS fresh"),
            history_df.selectExpr(*columns, "false AS fresh"),
        ]
    )
    candidates = candidates.selectExpr("*", f"micros div {bucket_micros} AS slot")
    active_cameras = candidates.selectExpr("slot", "camera AS searched").distinct()
    probes = lookup_join(probes, active_cameras, ["slot"]).filter("camera <> searched")
    probes = materialize(probes.selectExpr("*", "concat(slot, '/', searched) AS view"))
    candidates = candidates.selectExpr("*", "concat(slot, '/', camera) AS view")
    return (
        pairs_within(probes, candidates, radius_arcsec, ("one", "other"), same="view")
        .filter(f"abs(one_micros - other_micros) <= {gap_micros}")
        .filter("one_row_id < other_row_id OR NOT other_fresh")
        .selectExpr(
            "least(one_row_id, other_row_id) AS a_detection_id",
            "greatest(one_row_id, other_row_id) AS b_detection_id",
            "sep_arcsec",
            f"abs(one_micros - other_micros) / {MICROS_PER_SECOND} AS gap_seconds",
        )
    )
