"""Remove boilerplate lines shared by many documents (menus, footers, licence notices) using only built-in functions.

Texts are split on line feeds, so a null or empty text is one empty line. A line's *key* is the line trimmed of
whitespace and ASCII-lowercased. Blank lines have no key and are always kept. Keys are compared by 128-bit hash.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from skyweave.functions.numeric import with_pushdown_barrier
from skyweave.llm.letters import ascii_lower
from skyweave.llm.line_runs import HASH, LineRuns
from skyweave.sources.scratch import materialize, new_scratch_path
from skyweave.sources.writing import write_folders

LINES_PER_BUCKET = 4_000_000
# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_ROW_DIGEST = ["row_high", "row_low"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, n_batches: int = 6
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    The corpus is ingested into :class:`~skyweave.llm.line_runs.LineRuns` in ``n_batches`` batches; the batch count
    does not affect the result. Texts are scanned twice in total. Every row counts as a document, including duplicates
    and rows with a null id, and a key is counted once per document. See :func:`without_common_lines` for the output.
    """
    spark = docs.sparkSession
    batched_lines = hash_lines(docs).withColumn(
        "batch", pmod(F.hash("document"), lit(n_batches))
    )
    write_folders(
        batched_lines, path := new_scratch_path(spark), ["batch"], arranged=True
    )
    lines = spark.read.schema(batched_lines.schema).parquet(path)
    n_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(lines.count() / LINES_PER_BUCKET),
    )
    runs = LineRuns(
        spark, new_scratch_path(spark), min_documents, min(n_buckets, _MAX_BUCKETS)
    )
    for batch in range(n_batches):
        runs.add(lines.filter(col("batch") == batch), batch)
    return without_common_lines(docs, runs, lines)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: key hash, ``line_no``, generated ``document`` id and source row digest."""
    return (
        docs.select(
            "text",
            monotonically_increasing_id().alias("document"),
            *_hash(_ROW_DIGEST, "doc_id", "text"),
        )
        .select(
            "document",
            *_ROW_DIGEST,
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn(
            "line", with_pushdown_barrier(btrim("line", lit(string.whitespace)))
        )
        .filter("line <> ''")
        .withColumn("line", ascii_lower(col("line")))
        .select("document", *_ROW_DIGEST, "line_no", *_hash(HASH, "line"))
    )


def without_common_lines(
    docs: DataFrame, runs: LineRuns, lines: DataFrame | None = None
) -> DataFrame:
    """Remove the lines that are common in ``runs``. Pass ``lines`` to reuse stored :func:`hash_lines` output.

    All rows of ``docs`` and their other columns are preserved. ``text`` holds the remaining lines joined by line
    feeds. Adds ``n_lines`` (before removal) and ``n_dropped``, replacing any existing columns with those names. A null
    text stays null, and a text with all lines removed becomes empty. The cost per text is linear in its length. Only
    hashes and line numbers are joined against the runs.
    """
    lines = hash_lines(docs) if lines is None else lines
    common_lines = lines.join(runs.common(), HASH, "left_semi")
    to_drop = materialize(
        common_lines.groupBy(*_ROW_DIGEST).agg(collect_set("line_no").alias("dropped"))
    )
    rows = docs.drop("n_lines", "n_dropped").select(
        struct("*").alias("row"), *_hash(_ROW_DIGEST, "doc_id", "text")
    )
    joined = rows.join(to_drop, _ROW_DIGEST, "left").withColumn(
        "lines", split(expr("nvl(row.text, '')"), "\n")
    )
    kept_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    )
    return joined.select(
        col("row")
        .withField("text", coalesce(array_join(kept_lines, "\n"), "row.text"))
        .alias("row"),
        expr("bigint(size(lines)) AS n_lines"),
        expr("bigint(nvl(array_size(dropped), 0)) AS n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _hash(aliases: list[str], *columns: str) -> list[Column]:
    """Compute a 128-bit hash of ``columns`` as two 64-bit columns named by ``aliases``."""
    return [
        xxhash64(lit(seed), *columns).alias(name) for seed, name in enumerate(aliases)
    ]
