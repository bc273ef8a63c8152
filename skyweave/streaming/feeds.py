"""Utilities for running a job's Structured Streaming queries.

Per-key state is kept in Spark's state store, and append-only output uses Spark's file sink. Arbitrarily late rows are
accepted, so there is no watermark and RocksDB keeps the state on disk. Spatial searches cannot be expressed as
streaming plans because they decide per batch what to read and how to split dense regions. They run on each micro-batch
and store their results by batch ID, which makes replays after a restart idempotent.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skyweave.session import setting
from skyweave.sources import files
from skyweave.sources.batches import BatchFolders
from skyweave.sources.output import JobOutput
from skyweave.sources.scratch import materialize, scratch_scope
from skyweave.sources.tables import read_table, stream_table, table_path
from skyweave.sources.writing import get_write_options

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Defaults for a job's queries. Values set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, each batch uploads only the entries it changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and an optional trigger interval, such as ``"1 minute"``."""

    files_per_batch: int | None = 256
    interval: str | None = None


class StreamingJob:
    """A job's streaming queries, each named after its output and checkpointed in ``_progress/<name>``.

    Register the queries, then call :meth:`run`. Runs that share an output directory resume from the last checkpoint.
    """

    def __init__(self, output: JobOutput, pace: Pace) -> None:
        self.output = output
        self._spark = output.spark
        self._pace = pace
        self._stages: list[dict[str, DataStreamWriter]] = [{}]
        self._if_idle: dict[str, Callable[[], None]] = {}
        self._appended: dict[str, StructType] = {}

    def feed(self, data_dir: str, table: str) -> DataFrame:
        """Read a table as a streaming file source."""
        return stream_table(self._spark, data_dir, table, self._pace.files_per_batch)

    def append(self, name: str, stream: DataFrame) -> None:
        """Append a stream to the Parquet directory ``name`` with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").options(
            path=self.output.path(name), **get_write_options(self._spark)
        )
        self._stages[-1][name], self._appended[name] = writer, stream.schema

    def appended(self, name: str) -> DataFrame:
        """Read the rows appended to ``name`` so far."""
        return self._spark.read.schema(self._appended[name]).parquet(
            self.output.path(name)
        )

    def keep_current(
        self, name: str, aggregates: DataFrame, keys: Sequence[str]
    ) -> BatchFolders:
        """Write a streaming aggregation in update mode. The latest row for each key holds its current totals."""
        store = BatchFolders(self._spark, self.output.path(name), keys=keys)
        self.each_batch(name, aggregates, store.add, "update")
        return store

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. Batches can be replayed, so it must be idempotent.

        Each batch is first materialized to scratch storage. This commits the stream's state regardless of what the
        handler does, and allows repeated reads with column pruning and a known size. If the stream has no batches yet,
        the handler receives an empty batch with ID -1 so that its outputs are created with the right schema.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                handler(materialize(batch_df, self._spark), batch_id)

        self._stages[-1][name] = stream.writeStream.outputMode(
            output_mode
        ).foreachBatch(on_batch)
        self._if_idle[name] = lambda: on_batch(
            self._spark.createDataFrame([], stream.schema).limit(0), -1
        )

    def through(
        self,
        name: str,
        stream: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
        added_columns_ddl: str,
    ) -> DataFrame:
        """Apply a batch transform that adds the columns in ``added_columns_ddl`` and return the results as a stream.

        Results are staged in the directory ``name``. Queries registered after this call belong to the next stage.
        """
        store = BatchFolders(self._spark, self.output.path(name))
        self.each_batch(
            name,
            stream,
            lambda batch_df, batch_id: store.add(enrich(batch_df), batch_id),
        )
        self._stages.append({})
        files.make_folder(self._spark, store.root)
        schema = StructType([*stream.schema, *StructType.fromDDL(added_columns_ddl)])
        return self._spark.readStream.schema(schema).parquet(
            store.root, recursiveFileLookup=True
        )

    def run(self) -> None:
        """Process all available files. With a trigger interval, keep running until a query stops or fails."""
        if self._pace.interval:
            self._run_stage(
                {
                    name: writer
                    for stage in self._stages
                    for name, writer in stage.items()
                }
            )
        else:
            for stage in self._stages:
                self._run_stage(stage)

    def _run_stage(self, writers: dict[str, DataStreamWriter]) -> None:
        with ExitStack() as stack:
            queries = []
            for name, writer in writers.items():
                queries.append(self._start(name, writer))
                stack.callback(queries[-1].stop)
            if self._pace.interval:
                while not any(query.awaitTermination(1) for query in queries):
                    pass
            else:
                for query in queries:
                    query.awaitTermination()
        for name in writers.keys() & self._if_idle.keys():
            if not files.children(
                self._spark, self.output.path(f"_progress/{name}/offsets")
            ):
                self._if_idle[name]()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        with ExitStack() as stack:
            for key, value in STATE_STORE_SETTINGS.items():
                stack.enter_context(
                    setting(self._spark, key, self._spark.conf.get(key, None) or value)
                )
            return writer.trigger(**trigger).start(
                checkpointLocation=self.output.path(f"_progress/{name}")
            )


def prepare_stream_source(
    output: JobOutput, data_dir: str, table: str, n_files: int, pace: Pace
) -> tuple[str, Pace]:
    """Return the input directory and trigger config for streaming a table.

    A directory is streamed directly. A single file is treated as an archive and replayed in ``n_files`` batches.
    """
    spark = output.spark
    if files.is_folder(spark, table_path(data_dir, table)):
        return data_dir, pace
    replay_df = read_table(spark, data_dir, table).repartitionByRange(
        n_files, "received_at"
    )
    output.publish(table_path("replay", table), replay_df)
    return output.path("replay"), replace(pace, files_per_batch=1)


def night_sql(offset_seconds: int = 0) -> str:
    """Return SQL for a detection's observing night: the UTC date 12 hours earlier, regardless of session time zone."""
    micros = f"(unix_micros(observed_at) + {offset_seconds * MICROS_PER_SECOND - 12 * MICROS_PER_HOUR})"
    micros_per_day = 24 * MICROS_PER_HOUR
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
