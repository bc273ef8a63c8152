"""Data quality checks to run on catalogs, records and indices before downstream use."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyweave.functions.healpix import NO_CELL, PARTITION_NSIDE, cell_count, with_cell
from skyweave.functions.numeric import with_pushdown_barrier, double_sql, is_finite_sql
from skyweave.functions.sky import (
    chord_length,
    unit_vector_sql,
    is_valid_position,
    is_valid_position_sql,
)
from skyweave.jobs import job
from skyweave.operators.joins import lookup_join, union_all
from skyweave.operators.lookup import filter_catalog_by_records
from skyweave.operators.neighbours import count_pairs_by_ring
from skyweave.operators.vectors import AXES, squared_length_sql
from skyweave.plans.inputs import SURVEYS
from skyweave.session import map_concurrently
from skyweave.sources.layout import INDEX_COLUMNS, PARTITION, check_index_schema
from skyweave.sources.scratch import materialize
from skyweave.sources.tables import (
    CATALOG_TABLES,
    RECORD_TABLES,
    read_catalog,
    read_positions,
    read_records,
    read_table,
    table_path,
)

# Two 32-bit coordinates, a 32-bit cell and a 16-bit group.
INDEX_ENTRY_BYTES = 14


@job
def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the infrared index's size per partition, per cell and in total, for planning a crossmatch."""
    index = read_table(spark, data_dir, "ir_index")
    scopes = "explode(array(concat(healpix, '/', object_group_id), string(healpix), 'total')) AS scope"
    partition_stats = index.groupBy(*PARTITION).agg(
        expr("count(*) AS n"),
        expr(f"sum({INDEX_ENTRY_BYTES} + octet_length(object_id)) AS n_bytes"),
    )
    dfs = [
        partition_stats.selectExpr(scopes, "n", "n_bytes"),
        index.selectExpr(scopes, "object_id").distinct(),
        spark.sql("SELECT 'total' AS scope"),
    ]
    return (
        union_all(dfs)
        .groupBy("scope")
        .agg(
            expr("nvl(sum(n), 0) AS n_entries"),
            expr("count(object_id) AS n_objects"),
            expr("count(n) AS n_partitions"),
            expr("nvl(max(n), 0) AS largest_partition"),
            expr("nvl(sum(n_bytes), 0) AS est_bytes"),
        )
    )


def validate_index(index: DataFrame) -> DataFrame:
    """Count the index entries that violate each of six rules. Raise if the schema does not match."""
    rules = {
        "blank_id": "trim(object_id) = ''",
        "bad_position": f"{is_valid_position_sql()} IS NOT TRUE",
        "bad_cell": f"healpix < 0 OR healpix >= {cell_count(PARTITION_NSIDE)}",
        "bad_group": "object_group_id < 0",
    }
    spans_partitions = " OR ".join(f"min({name}) < max({name})" for name in PARTITION)
    object_counts = (
        check_index_schema(index)
        .groupBy(*INDEX_COLUMNS)
        .agg(expr("count(*) AS n"))
        .groupBy("object_id")
        .agg(
            *(
                expr(f"sum(if({violation_sql}, n, 0)) AS {rule}")
                for rule, violation_sql in rules.items()
            ),
            expr("sum(n - 1) AS repeated_row"),
            expr(f"if({spans_partitions}, sum(n), 0) AS split_object"),
            expr("sum(n) AS n_total"),
        )
    )
    metric_cols = object_counts.columns[1:]
    totals = object_counts.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in metric_cols)
    )
    return totals.unpivot(
        "n_total", metric_cols[:-1], "rule_name", "n_entries"
    ).selectExpr("rule_name", "n_entries", "n_total", "n_entries = 0 AS passed")


@job
def index_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered infrared index, read with the schema stored in its files."""
    return validate_index(spark.read.parquet(table_path(data_dir, "ir_index")))


@job
def index_reconcile(
    spark: SparkSession, data_dir: str, *, tolerance_arcsec: float = 0.2
) -> DataFrame:
    """Report the objects that differ between the infrared index and its data, with the type of mismatch.

    An object has ``moved`` if any of its index entries is beyond the tolerance from any of its data rows.
    Comparing the two sides' bounding boxes resolves nearly all objects without a pairwise comparison.
    """
    index, data = (
        read_table(spark, data_dir, table) for table in ("ir_index", "ir_sources")
    )
    max_chord = chord_length(tolerance_arcsec)
    max_axis_distance = (
        "greatest(index_high{0} - data_low{0}, data_high{0} - index_low{0})"
    )
    problem_sql = f"""CASE
        WHEN n_index = 0 THEN 'missing_in_index'
        WHEN n_data = 0 THEN 'missing_in_data'
        WHEN one_sided_partition THEN 'wrong_partition'
        WHEN greatest({", ".join(map(max_axis_distance.format, AXES))}) > {double_sql(max_chord)} THEN 'moved'
        WHEN {squared_length_sql(max_axis_distance)} > {double_sql(max_chord**2)} THEN 'unsure' END"""
    flagged = materialize(
        _summarize_sides_by_object(index, data)
        .selectExpr("object_id", f"{problem_sql} AS problem", "n_index", "n_data")
        .filter("problem IS NOT NULL")
    )
    unresolved = flagged.filter("problem = 'unsure'")
    if unresolved.isEmpty():
        return flagged
    within_tolerance = _filter_within_tolerance(
        index, data, unresolved, tolerance_arcsec
    )
    return flagged.join(within_tolerance, "object_id", "left_anti").replace(
        "unsure", "moved", "problem"
    )


def _summarize_sides_by_object(index: DataFrame, data: DataFrame) -> DataFrame:
    """Compute the row count and the bounding box of valid positions for each object and side."""
    sides = {"index": index, "data": data}
    combined = union_all(
        df.selectExpr(
            "object_id",
            *PARTITION,
            f"1 AS n_{side}",
            *(
                f"if({is_valid_position_sql()}, {value}, NULL) AS {side}{axis}"
                for axis, value in unit_vector_sql().items()
            ),
        )
        for side, df in sides.items()
    )
    bounds = [
        (agg_func, f"{side}{axis}", f"{side}_{name}{axis}")
        for side in sides
        for name, agg_func in (("low", "min"), ("high", "max"))
        for axis in AXES
    ]
    return (
        combined.groupBy("object_id", *PARTITION)
        .agg(
            *(expr(f"count(n_{side}) AS n_{side}") for side in sides),
            *(
                expr(f"{agg_func}({column}) AS {alias}")
                for agg_func, column, alias in bounds
            ),
        )
        .groupBy("object_id")
        .agg(
            *(expr(f"sum(n_{side}) AS n_{side}") for side in sides),
            *(expr(f"{agg_func}({alias}) AS {alias}") for agg_func, _, alias in bounds),
            expr("any(n_index = 0 OR n_data = 0) AS one_sided_partition"),
        )
    )


def _filter_within_tolerance(
    index: DataFrame, data: DataFrame, objects: DataFrame, tolerance_arcsec: float
) -> DataFrame:
    """Return the objects for which every pair of index entry and data row is within the tolerance."""

    def get_distinct_positions(df: DataFrame) -> DataFrame:
        matched = lookup_join(df, objects, ["object_id"], "left_semi").filter(
            is_valid_position()
        )
        return materialize(
            matched.selectExpr("0 AS row_id", "object_id", "ra", "decl").distinct()
        )

    index_positions, data_positions = map_concurrently(
        index.sparkSession, get_distinct_positions, (index, data)
    ).values()
    inclusive_radius = math.nextafter(tolerance_arcsec, math.inf)
    pair_counts = count_pairs_by_ring(
        index_positions,
        data_positions,
        [inclusive_radius],
        by=["object_id"],
        same="object_id",
    )
    dfs = [
        pair_counts,
        index_positions.selectExpr("object_id", "1 AS entry"),
        data_positions.selectExpr("object_id", "1 AS data_row"),
    ]
    return (
        union_all(dfs)
        .groupBy("object_id")
        .agg(expr("sum(n_pairs) = count(entry) * count(data_row) AS all_close"))
        .filter("all_close")
    )


@job
def lookup_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records whose coordinate lookup fails because they match zero or multiple catalog rows."""

    def find_violations(survey: str) -> DataFrame:
        records = read_records(spark, data_dir, survey).select(
            "row_id", "file_path", "object_id"
        )
        catalog_counts = (
            filter_catalog_by_records(read_catalog(spark, data_dir, survey), records)
            .groupBy("object_id")
            .agg(
                expr("count(*) AS n_rows"),
                expr("count(DISTINCT struct(ra, decl)) AS n_positions"),
            )
        )
        return (
            lookup_join(records, catalog_counts, ["object_id"], "left")
            .filter("n_rows IS DISTINCT FROM 1")
            .selectExpr(
                f"'{survey}' AS survey",
                "row_id",
                "file_path",
                "string(object_id) AS lookup_key",
                "nvl(n_rows, 0) AS n_catalog_rows",
                "nvl(n_positions, 0) AS n_positions",
            )
        )

    return union_all(map(find_violations, RECORD_TABLES))


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicate ID with its number of distinct row versions, ``n_versions``.

    IDs are counted first, so only rows with a duplicate ID are compared in full.
    """
    duplicate_keys = materialize(
        df.groupBy("object_id").count().filter("count > 1").select("object_id")
    )
    return (
        lookup_join(df, duplicate_keys, ["object_id"], "left_semi")
        .selectExpr(
            "row_id", "object_id", "struct(* EXCEPT (row_id, object_id)) AS content"
        )
        .groupBy("object_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT content) AS n_versions"),
            expr("min(row_id) AS first_row_id"),
            expr("max(row_id) AS last_row_id"),
        )
    )


@job
def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs in each table. One version means exact duplicates; several mean conflicting rows."""

    def find_table_duplicates(table: str) -> DataFrame:
        return find_duplicate_ids(read_table(spark, data_dir, table)).selectExpr(
            f"'{table}' AS table_name",
            "string(object_id) AS object_id",
            "* EXCEPT (object_id)",
        )

    tables = [*RECORD_TABLES.values(), *CATALOG_TABLES.values()]
    return union_all(map_concurrently(spark, find_table_duplicates, tables).values())


@job
def position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with invalid coordinates, or with an incorrect cell that would make the border rule drop them."""
    positions = union_all(
        read_positions(
            spark,
            data_dir,
            survey,
            "bigint(healpix) AS healpix",
            f"'{survey}' AS survey",
        )
        for survey in SURVEYS
    )
    problem_sql = f"""CASE
        WHEN ra IS NULL OR decl IS NULL THEN 'missing'
        WHEN NOT ({is_finite_sql("ra")} AND {is_finite_sql("decl")}) THEN 'not_finite'
        WHEN abs(decl) > 90 THEN 'bad_decl'
        WHEN healpix <> true_healpix THEN 'wrong_cell'
        WHEN ra < 0 OR ra >= 360 THEN 'ra_out_of_range' END"""
    audited = with_cell(positions, PARTITION_NSIDE, "true_healpix").withColumn(
        "problem", with_pushdown_barrier(expr(problem_sql))
    )
    return audited.filter("problem IS NOT NULL").selectExpr(
        "survey",
        "row_id",
        "problem",
        "ra",
        "decl",
        "healpix",
        f"nullif(true_healpix, {NO_CELL}) AS true_healpix",
    )
