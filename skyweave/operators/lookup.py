"""Lookups by object id: resolve coordinates for records and fetch records for lists of ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from skyweave.functions.ids import integer_id, unwrapped_id
from skyweave.operators.joins import first_per_key, lookup_join, quoted_columns
from skyweave.operators.sieve import prune_and_prefilter
from skyweave.sources.filed import FiledRecords
from skyweave.sources.scratch import materialize

COORDINATES = ("ra", "decl", "healpix")
LOOKUP_FAILURE_REASON = "CASE n_catalog_rows WHEN 0 THEN 'no_catalog_row' WHEN 1 THEN NULL ELSE 'several_catalog_rows' END"


def filter_catalog_by_records(
    catalog: DataFrame, records: DataFrame, send_digest: bool = True
) -> DataFrame:
    """Return the catalog rows whose ``object_id`` appears in ``records``, usually a small subset."""
    return lookup_join(
        catalog,
        records.select("object_id").distinct(),
        ["object_id"],
        "left_semi",
        send_digest,
    )


def lookup_coordinates(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the match count ``n_catalog_rows`` to every record, and coordinates where there is exactly one match.

    The catalog is first aggregated to one row per id, so ids duplicated on both sides cause no join fan-out.
    """
    catalog_by_id = (
        filter_catalog_by_records(catalog, records, send_digest=False)
        .groupBy("object_id")
        .agg(
            expr("count(*) AS n_catalog_rows"),
            *(
                expr(f"if(count(*) = 1, max({name}), NULL) AS {name}")
                for name in COORDINATES
            ),
        )
    )
    joined = lookup_join(
        records, catalog_by_id, ["object_id"], "left", send_digest=False
    )
    return joined.selectExpr(
        *quoted_columns(records),
        *COORDINATES,
        "coalesce(n_catalog_rows, 0) AS n_catalog_rows",
    )


def get_resolved_records(lookup_results: DataFrame) -> DataFrame:
    """Return the records that matched exactly one catalog row, with its coordinates as stored."""
    return lookup_results.filter("n_catalog_rows = 1").drop("n_catalog_rows")


def get_unresolved_records(lookup_results: DataFrame) -> DataFrame:
    """Return unmatched and ambiguous records with a ``reason``. Multiple matches are ambiguous even if identical."""
    return (
        lookup_results.filter("n_catalog_rows <> 1")
        .drop(*COORDINATES)
        .selectExpr("*", f"{LOOKUP_FAILURE_REASON} AS reason")
    )


def with_coordinates(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the records with exactly one catalog match, adding ``ra``, ``decl`` and ``healpix``."""
    return get_resolved_records(lookup_coordinates(records, catalog))


def explode_requested_ids(requests: DataFrame) -> DataFrame:
    """Explode each request's ``object_ids`` into rows with ``requested_id`` and its 1-based position ``key_no``."""
    exploded = requests.selectExpr(
        "* EXCEPT (object_ids)", "posexplode(object_ids) AS (key_no, requested_id)"
    )
    return exploded.withColumn("key_no", expr("key_no + 1"))


def fetch_requested_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the ids from :func:`explode_requested_ids` in the records of each request's ``file_path``.

    Each id gets an ``outcome`` (found, absent or malformed) and its first matching record. An absent id never
    falls back to a neighbouring record. Ids are parsed according to the type of the records' ``object_id``.
    """
    parse_id = (
        unwrapped_id if dict(records.dtypes)["object_id"] == "string" else integer_id
    )
    requested_ids = explode_requested_ids(requests).withColumn(
        "object_id", parse_id("requested_id")
    )
    join_keys = ["file_path", "object_id"]
    return lookup_join(
        requested_ids, first_per_key(records, join_keys), join_keys, "left"
    ).selectExpr(
        "*",
        """CASE WHEN object_id IS NULL THEN 'malformed'
                WHEN row_id IS NULL THEN 'absent'
                ELSE 'found' END AS outcome""",
    )


def fetch_listed(store: FiledRecords, requests: DataFrame) -> DataFrame:
    """Fetch the full ``record`` for each id found by :func:`fetch_requested_records`, reading only the requested files."""
    records = store.read(requests.select("file_path"))
    matches = fetch_requested_records(
        requests, records.select("file_path", "object_id", "row_id")
    ).filter("outcome = 'found'")
    matches = materialize(matches.drop("outcome"))
    full_records = prune_and_prefilter(records, matches.select("row_id")).select(
        "row_id", struct("*").alias("record")
    )
    return matches.join(full_records.hint("merge"), "row_id")
