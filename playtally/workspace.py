"""Shared storage for intermediate results that must survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.session import overriding
from playtally.sources.paths import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this, shuffle files from a completed write remain until garbage collection runs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_steps: ContextVar[list[StoragePath]] = ContextVar("steps")
_unscoped_temp_paths: list[StoragePath] = []


@atexit.register
def _cleanup_unscoped_temp_paths() -> None:
    # The JVM may have already shut down.
    with suppress(Py4JError, OSError):
        for path in _unscoped_temp_paths:
            path.discard()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. On a cluster no machine's own disk will do, so the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="playtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> StoragePath:
    """Return a new intermediate table path, cleaned up by the enclosing `discarding_steps`."""
    path = StoragePath(spark, scratch_path(spark, "step"))
    _steps.get(_unscoped_temp_paths).append(path)
    return path


def store_step(
    rows: DataFrame,
    step: StoragePath,
    read_schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Write `rows` to `step` with the given Parquet `options` and read them back.

    `step` should be a path returned by `new_intermediate_path`.
    """
    with overriding(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(step.location)
    return rows.sparkSession.read.schema(read_schema or rows.schema).parquet(
        step.location
    )


def materialize(
    rows: DataFrame, read_schema: StructType | None = None, **options: str
) -> DataFrame:
    """Write `rows` to an intermediate table in the checkpoint directory and read it back.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size.
    The table is deleted when the enclosing `discarding_steps` block exits, or on process exit if
    there is no such block.
    """
    return store_step(
        rows, new_intermediate_path(rows.sparkSession), read_schema, **options
    )


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in the block or decorated function."""
    paths = []
    token = _steps.set(paths)
    try:
        yield
    finally:
        _steps.reset(token)
        for path in paths:
            path.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
