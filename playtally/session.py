"""SparkSession creation and performance tuning."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect only speed and memory usage, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Compressed shuffles of counts are small relative to their compute cost, so coalesce less.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Runs and batches repeat the same plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams accept arbitrarily late plays, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target compressed bytes per task. A play compresses to about 12 bytes but needs ten times that
# to sort or group, so Spark's defaults of 64 to 256 MB would use gigabytes of memory per task.
TASK_BYTES = 16 << 20
# Estimated upper bound on the ratio of shuffle size to Parquet input size.
_SHUFFLE_GROWTH = 4
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_SKEW_FACTOR_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with its current config and apply `overrides` to the clone only."""
    # Cloning also inherits configs that cannot be set individually on a running session.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def tune_session_for_input(
    spark: SparkSession, input_bytes: int, compression_factor: int = 1
) -> SparkSession:
    """Return a session that scales task count, not task size, with the input, even for skewed keys.

    Joins use a shuffled hash join, avoiding a sort, when every partition of one side fits in a
    task. If shuffled rows compress `compression_factor` times better than usual, the target
    shuffle partition size is divided by that factor.

    Smaller partition sizes and higher partition counts already set on `spark` are preserved.
    `spark` is never modified, and is returned as is if the whole input fits in one task.
    """
    if input_bytes <= TASK_BYTES:
        return spark
    min_partitions = _SHUFFLE_GROWTH * input_bytes // TASK_BYTES
    partition_bytes = TASK_BYTES // compression_factor
    limits = {
        _MAX_PARTITION_BYTES_KEY: TASK_BYTES,
        _ADVISORY_PARTITION_SIZE_KEY: partition_bytes,
        _SKEW_THRESHOLD_KEY: partition_bytes,
    }
    sizes = {
        key: min(_parse_byte_size(spark.conf.get(key)), limit)
        for key, limit in limits.items()
    }
    overrides = {
        **sizes,
        _HASH_JOIN_THRESHOLD_KEY: max(
            _parse_byte_size(spark.conf.get(_HASH_JOIN_THRESHOLD_KEY)),
            sizes[_ADVISORY_PARTITION_SIZE_KEY],
        ),
        _SKEW_FACTOR_KEY: min(float(spark.conf.get(_SKEW_FACTOR_KEY)), 2),
        _SHUFFLE_PARTITIONS_KEY: max(get_shuffle_partitions(spark), min_partitions),
    }
    return clone_session(spark, {key: str(value) for key, value in overrides.items()})


@contextmanager
def overriding(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply config `overrides` to the session, restoring previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
