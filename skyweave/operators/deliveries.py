"""Incrementally append deliveries to a stored survey without reading or rewriting its existing payloads.

Each delivery is first staged in full as a standalone survey in ``_deliveries/<name>``. Its group directories are then
renamed into the survey, followed by its index files. The index therefore never references missing data, and an
interrupted publish is completed by the next call.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from skyweave.operators.heavy import arranged_with
from skyweave.operators.joins import first_per_key, lookup_join, union_all
from skyweave.operators.lookup import (
    lookup_coordinates,
    get_resolved_records,
    get_unresolved_records,
)
from skyweave.operators.ranking import with_object_groups
from skyweave.operators.sieve import prefilter_by_keys
from skyweave.sources import datasets, files
from skyweave.sources.layout import (
    GROUP_SIZE,
    INDEX_FOLDER,
    PARTITION,
    PARTITIONS_FOLDER,
    StoredSurvey,
    build_index_entries,
)
from skyweave.sources.scratch import materialize, scratch_scope

_DELIVERIES_DIR = "_deliveries"
_QUARANTINE_DIR = "_quarantine"
_PUBLISHED = "_moved_in"


def add_delivery(
    root: str,
    name: str,
    records: DataFrame,
    catalog: DataFrame,
    group_size: int = GROUP_SIZE,
) -> StoredSurvey:
    """Append records to the survey at ``root``, creating it if needed.

    Each record gets its coordinates from its unique catalog row. Objects are deduplicated by earliest delivery, then
    lowest ``row_id``; see :func:`read_quarantine` for rejected records. Within each cell, new objects are assigned in
    ID order to new groups numbered after the highest existing one. Adding the same delivery name again is a no-op.
    Concurrent writers are not supported.
    """
    if not re.fullmatch(r"[^\W_][\w.+-]*", name):
        raise ValueError(f"a delivery's name must be fit for a folder, got {name!r}")
    spark = records.sparkSession
    root = root.rstrip("/")
    for existing_name in list_deliveries(spark, root):
        _publish_delivery(spark, root, existing_name)
    if name not in list_deliveries(spark, root):
        with scratch_scope(spark):
            _write_delivery(root, name, records, catalog, group_size)
        _publish_delivery(spark, root, name)
    return StoredSurvey(spark, root)


def list_deliveries(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the deliveries that have been written for a survey."""
    return [
        name
        for name in files.children(spark, f"{root}/{_DELIVERIES_DIR}")
        if not name.startswith(("_", "."))
    ]


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``row_id``, ``object_id``, ``delivery`` and ``reason`` of rejected records from all deliveries."""
    return spark.read.parquet(
        *(
            f"{root}/{_DELIVERIES_DIR}/{name}/{_QUARANTINE_DIR}"
            for name in list_deliveries(spark, root)
        )
    )


def _write_delivery(
    root: str, name: str, records: DataFrame, catalog: DataFrame, group_size: int
) -> None:
    spark = records.sparkSession
    records = records.withColumn("delivery", lit(name))
    survey = (
        StoredSurvey(spark, root)
        if files.exists(spark, f"{root}/{INDEX_FOLDER}")
        else None
    )
    ids = lookup_coordinates(records.select("row_id", "object_id", "delivery"), catalog)
    ids = materialize(ids.withColumn("healpix", col("healpix").cast("bigint")))
    grouped = _group_new_objects(
        first_per_key(get_resolved_records(ids), ["object_id"]), survey, group_size
    )
    output_df = arranged_with(
        records, grouped.drop("delivery"), PARTITION, order=["object_id"]
    )
    index = build_index_entries(grouped)
    if survey:
        _check_compatibility(survey, output_df)
    index = index.to(survey.index.schema) if survey else index.drop("row_id")
    duplicates = (
        get_resolved_records(ids)
        .join(grouped, "row_id", "left_anti")
        .withColumn("reason", lit("repeated_object"))
    )
    rejected = union_all([get_unresolved_records(ids), duplicates]).select(
        "row_id", "object_id", "delivery", "reason"
    )
    StoredSurvey.write(
        output_df,
        f"{root}/{_DELIVERIES_DIR}/{name}",
        index,
        arranged=True,
        beside={_QUARANTINE_DIR: rejected},
    )


def _group_new_objects(
    objects: DataFrame, survey: StoredSurvey | None, group_size: int
) -> DataFrame:
    """Assign objects not yet in the survey to groups, numbered after the highest existing group ID in each cell."""
    if not survey:
        return materialize(
            with_object_groups(objects, group_size=group_size).drop("rank_in_cell")
        )
    existing_ids = prefilter_by_keys(
        survey.index, objects.selectExpr("string(object_id) AS object_id")
    ).selectExpr("object_id AS known")
    new_objects = materialize(
        objects.join(existing_ids, expr("string(object_id) = known"), "left_anti")
    )
    max_group_ids = survey.partitions.groupBy(expr("bigint(healpix) AS healpix")).agg(
        expr("max(object_group_id) AS last")
    )
    grouped = lookup_join(
        with_object_groups(new_objects, group_size=group_size),
        max_group_ids,
        ["healpix"],
        "left",
    )
    grouped = grouped.withColumn(
        "object_group_id", expr("int(object_group_id + nvl(last + 1, 0))")
    )
    return materialize(grouped.drop("last", "rank_in_cell"))


def _check_compatibility(survey: StoredSurvey, df: DataFrame) -> None:
    """Raise if the survey lacks partition metadata or ``df`` has columns that cannot be read with its schema."""
    if not files.exists(survey.spark, f"{survey.root}/{PARTITIONS_FOLDER}"):
        raise ValueError(
            f"{survey.root} was written by another tool; store it with StoredSurvey.write first"
        )
    stored_dtypes = {
        (field.name, field.dataType.simpleString()) for field in survey.schema
    }
    if incompatible := [
        column
        for column, dtype in df.drop("delivery").dtypes
        if (column, dtype) not in stored_dtypes
    ]:
        raise ValueError(
            f"{survey.root} has no column {', '.join(incompatible)} of the delivered type"
        )


def _publish_delivery(spark: SparkSession, root: str, name: str) -> None:
    """Move a staged delivery's remaining files into the survey, data first and index last."""
    delivery_dir = f"{root}/{_DELIVERIES_DIR}/{name}"
    if files.exists(spark, f"{delivery_dir}/{_PUBLISHED}"):
        return
    if not files.exists(spark, f"{root}/{datasets.INFO_FILE}"):
        with datasets.staged(spark, f"{root}/{datasets.INFO_FILE}") as staging_path:
            files.write_json(
                spark, staging_path, datasets.read_metadata(spark, delivery_dir)
            )
    cell_dirs = [
        folder
        for folder in files.children(spark, delivery_dir)
        if folder.startswith("healpix=")
    ]
    for folder in (*cell_dirs, PARTITIONS_FOLDER, INDEX_FOLDER):
        if not files.exists(spark, f"{root}/{folder}"):
            files.rename_new(spark, f"{delivery_dir}/{folder}", f"{root}/{folder}")
            continue
        for entry in files.children(spark, f"{delivery_dir}/{folder}"):
            if not entry.startswith(("_", ".")):
                files.rename_new(
                    spark,
                    f"{delivery_dir}/{folder}/{entry}",
                    f"{root}/{folder}/{entry}",
                )
    files.write_bytes(spark, f"{delivery_dir}/{_PUBLISHED}", b"")
