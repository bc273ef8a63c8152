"""Intermediate tables on the cluster's shared storage.

Jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, support column pruning, and give the optimizer accurate size statistics, so they are
broadcast only when they are actually small.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyweave.sources import files
from skyweave.sources.writing import write_folders

_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_folders: dict[str, str] = {}
_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode.

    Local sessions fall back to a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="skyweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is cleaned up with the scratch tables."""
    return f"{_scoped_folder.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and read it back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _write_and_read_back(rows, new_scratch_path(spark), spark, **options)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_fn(), path, spark)


def _write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession, **options: str
) -> DataFrame:
    # IDs and coordinates have high cardinality, and plain encoding keeps file sizes close to the raw data size.
    write_folders(rows, path, **{"parquet.enable.dictionary": "false"}, **options)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Outside a scope, they are kept until the application exits, since lazy results may still depend on them.
    """
    folder = new_shared_path(spark, "scratch")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory on shared storage. It is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = new_shared_path(spark, "scratch")
            fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]
