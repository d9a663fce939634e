"""Store intermediate tables in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabselect.sources import files
from tabselect.sources.tables import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tabselect-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch paths, tables and checkpoints created within this scope.

    Also usable as a decorator. A result that outlives the scope must be collected with ``settled`` or
    written to a path that was not allocated within the scope.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _register_cleanup(cleanup: Callable[[], None]) -> None:
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(cleanup)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage, valid until the current scratch scope (or else the application) ends."""
    folder = files.ManagedFolder(spark, get_shared_folder(spark), "tabselect")
    _register_cleanup(folder.release)
    return files.join(folder.path, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and read it back.

    This truncates the lineage. Unlike ``checkpoint``, it allows column pruning and gives accurate size statistics.
    """
    return write_parquet(df, scratch_path(df.sparkSession, "table"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, preserving its exact partitioning."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    managed_checkpoint = files.ManagedCheckpoint(df)
    _register_cleanup(managed_checkpoint.release)
    return managed_checkpoint.rows
