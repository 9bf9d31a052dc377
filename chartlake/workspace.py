"""Scratch storage shared by all executors, so that jobs can survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.folders import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Codec for tables dominated by random ids, which Snappy cannot compress.
COMPACT_CODEC = "zstd"

Store = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()
_process_folders: dict[str, str] = {}


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{_get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Intended for large DataFrames that are read more than once.

    Compared with ``materialize``, this uses less storage and allows column pruning. It also gives
    Spark accurate size statistics, whereas a checkpoint keeps the old estimate and may be wrongly
    broadcast. The table is deleted on process exit.
    """
    return _write_and_reload(
        df, f"{_get_process_folder(df.sparkSession)}/{uuid.uuid4().hex}", compression
    )


@contextmanager
def working_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Store]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on context exit."""
    checkpoint_folder = HadoopFolder(spark, _get_checkpoint_folder(spark))
    with checkpoint_folder.scratch() as scratch:
        scratch_dir = f"{checkpoint_folder.path}/{scratch}"
        yield lambda df: _write_and_reload(
            df, f"{scratch_dir}/{uuid.uuid4().hex}", compression
        )


def _write_and_reload(df: DataFrame, path: str, compression: str | None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_process_folder(spark: SparkSession) -> str:
    """Get or create this process's directory in shared storage, with best-effort cleanup at exit."""
    checkpoint_dir = _get_checkpoint_folder(spark)
    with _setup_lock:
        if checkpoint_dir not in _process_folders:
            folder = HadoopFolder(spark, checkpoint_dir)
            cleanup = ExitStack()
            cleanup.enter_context(suppress(Py4JError, OSError))
            _process_folders[checkpoint_dir] = (
                f"{folder.path}/{cleanup.enter_context(folder.scratch())}"
            )
            atexit.register(cleanup.close)
        return _process_folders[checkpoint_dir]


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_temp_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    """Create a temp directory that is deleted at exit. Executors can only share it in local mode."""
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="chartlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
