"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
optimizer accurate size statistics. Scratch tables are deleted when the application exits.
"""

import atexit
import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from basketline.session import session_setting
from basketline.sources.storage import OwnedFolder, qualify_path

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, OwnedFolder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _try_remove_folder(folder: OwnedFolder) -> None:
    try:
        folder.remove()
    except (OSError, ValueError) as error:
        log.warning("scratch folder %s was left behind: %s", folder.path, error)


def _get_current_folder(spark: SparkSession) -> OwnedFolder:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = OwnedFolder(
            qualify_path(spark, scratch_root), "basketline"
        )
        atexit.register(_try_remove_folder, _run_folders[scratch_root])
    return _scope.get() or _run_folders[scratch_root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return OwnedFolder(_get_current_folder(spark).path, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back.

    Spark cleans up the shuffle files as soon as the write finishes, so a multi-step job only needs
    enough disk space for its largest step.
    """
    spark = df.sparkSession
    folder = OwnedFolder(_get_current_folder(spark).path, "table")
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete a `materialize` result that will not be read again; ignore any other DataFrame."""
    if df in _materialized_folders:
        _try_remove_folder(_materialized_folders.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Required for long-running jobs."""
    folder = OwnedFolder(_get_current_folder(spark).path, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _try_remove_folder(folder)
