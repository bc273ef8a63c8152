"""SparkSession configuration and helpers for running actions concurrently."""

import contextvars
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each output file has a fixed write overhead, so keep parallelism high even for small data volumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A full-size cutout takes 1.15 MB, so the default batch of 4096 rows would take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Whole-stage codegen copies a full cutout record in a single generated method, which is ten times slower.
    "spark.sql.codegen.maxFields": "48",
    # A single job can generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows plan building several-fold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_holders: Counter[tuple[SparkSession, str]] = Counter()
_previous_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("skyweave").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle executors."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], keys: Iterable
) -> dict:
    """Run ``action(key)`` for each key using :func:`run_concurrently` and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If contexts overlap, the first sets it and the last to exit restores it."""
    session_key = (spark, key)
    with _lock:
        if not _holders[session_key]:
            _previous_settings[session_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _holders[session_key] += 1
    try:
        yield
    finally:
        with _lock:
            _holders[session_key] -= 1
            if not _holders[session_key]:
                del _holders[session_key]
                previous_value = _previous_settings.pop(session_key)
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)
