"""Working folders in the shared location that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillflow.files import StoragePath
from tillflow.session import config_defaults
from tillflow.sinks.folders import write_new

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_local_root().name}"


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return a private temporary directory for local mode, deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillflow-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the Spark application ends."""
    folder = StoragePath(spark, _shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.make_folder()
    folder.remove_on_exit()
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the ``with`` block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    The result is computed once, has its lineage truncated, survives executor loss, and has size
    statistics that Spark can use to choose a broadcast join. The upstream shuffle files are no longer
    needed, so Spark is configured to clean them up immediately.
    """
    return _write_scratch_table(df, create_scratch_folder(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch tables it created."""
    folder = create_scratch_folder(spark, prefix)
    with scratch_scope():
        return _write_scratch_table(build_df(), folder)


def _write_scratch_table(df: DataFrame, folder: str) -> DataFrame:
    with config_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_new(df, f"{folder}/rows")
