"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from skyweave.functions.ids import unwrapped_id
from skyweave.sources import files
from skyweave.sources.schemas import TABLE_SCHEMAS

CATALOG_TABLES = {"spec": "spec_catalog", "image": "image_catalog", "ir": "ir_sources"}
RECORD_TABLES = {"spec": "spec_records", "image": "image_records"}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def table_paths(data_dir: str, *tables: str) -> list[str]:
    """Return the paths of the given input tables."""
    return [table_path(data_dir, table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_catalog(spark: SparkSession, data_dir: str, survey: str) -> DataFrame:
    """Read the catalog table that contains a survey's positions."""
    if survey not in CATALOG_TABLES:
        raise ValueError(
            f"unknown survey {survey!r}; choose from {', '.join(CATALOG_TABLES)}"
        )
    return read_table(spark, data_dir, CATALOG_TABLES[survey])


def read_positions(
    spark: SparkSession, data_dir: str, survey: str, *extra_exprs: str
) -> DataFrame:
    """Read a survey's ``row_id``, ``ra`` and ``decl``, plus any columns or SQL expressions in ``extra_exprs``."""
    return read_catalog(spark, data_dir, survey).selectExpr(
        "row_id", "ra", "decl", *extra_exprs
    )


def read_records(spark: SparkSession, data_dir: str, survey: str) -> DataFrame:
    """Read a survey's raw records, with ``object_id`` normalized to the catalog's format."""
    return normalize_object_ids(read_table(spark, data_dir, RECORD_TABLES[survey]))


def normalize_object_ids(df: DataFrame) -> DataFrame:
    """Strip the bytes-literal wrapper from string IDs in raw records. Integer IDs are left unchanged."""
    if dict(df.dtypes)["object_id"] == "string":
        return df.withColumn("object_id", unwrapped_id())
    return df


def require_files(df: DataFrame, description: str) -> DataFrame:
    """Raise if a scan has no input files, since with a declared schema it would silently return no rows."""
    if not df.inputFiles():
        raise FileNotFoundError(f"no input file for {description}")
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    path = table_path(data_dir, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no feed at {path}")
    if not files.is_folder(spark, path):
        # The streaming file source requires a directory or glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
