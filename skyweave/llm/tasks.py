"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyweave.sources import files
from skyweave.sources.scratch import get_application_folder

Columns = dict[str, Any]

CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4_900_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 16
_PACKAGE = Path(__file__).resolve().parents[1]

_shipped_to: set[str] = set()
_lock = threading.Lock()


class OutputSchema:
    """Output schema of a task function. Creating one also configures the session to run such functions.

    It ships this package to the executors and sets a small Arrow batch size limit unless one is already configured.
    Each batch has several off-heap copies, so Spark's 64 MB default would put executors under memory pressure.
    """

    def __init__(self, spark: SparkSession, columns: str):
        _ship_library(spark)
        if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        self.schema = StructType.fromDDL(columns)
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """Build a record batch with this schema from arrays or lists keyed by column name."""
        arrays = [_as_array(columns[field.name], field.type) for field in self._arrow]
        return pa.record_batch(arrays, schema=self._arrow)

    def table(self, columns: Columns | None = None) -> pa.Table:
        """Build an Arrow table with this schema. The table is empty if no columns are given."""
        return pa.Table.from_batches(
            [self.batch(columns)] if columns else [], self._arrow
        )


def column_type(df: DataFrame, column: str) -> str:
    """Return a column's SQL type as a string."""
    return df.schema[column].dataType.simpleString()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even chunks of up to about ``chunk_bytes`` of a string or binary column."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        split_points = np.linspace(
            0, cumulative_bytes[-1], math.ceil(cumulative_bytes[-1] / chunk_bytes) + 1
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(cumulative_bytes, split_points, "right"))
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``chunk_bytes`` of ``text``. Individual texts are never split."""
    output = OutputSchema(df.sparkSession, columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for chunk in iter_chunks(batches, "text", chunk_bytes):
            yield output.batch(func(chunk))

    return df.mapInArrow(process_partition, output.schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func(texts, *args)``, which must return one row per text, as an Arrow UDF that returns a struct."""
    output = OutputSchema(spark, columns)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = (
            output.batch(func(*chunk.columns))
            for chunk in iter_chunks([batch], "0", chunk_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(process_batch, output.schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain the peak allocation of earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors. If it was imported from an archive, they already have it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        path = f"{get_application_folder(spark)}/{_PACKAGE.name}-tasks.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)
