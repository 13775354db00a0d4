"""Shared source, trigger and folder layout for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from playtally.schemas import PLAYS_SCHEMA
from playtally.sources.dimensions import Dimensions
from playtally.sources.tables import DatePartitionedTable, ParquetTable
from playtally.workspace import discarding_steps


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts files past Spark's default one-week age limit."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_play_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream plays from the Parquet files that arrive under `path`, which may be a glob."""
    return file_stream_reader(spark, files_per_batch).schema(PLAYS_SCHEMA).parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `process_batch` at an `interval` such as "5 minutes", or until caught up if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(
        discarding_steps()(process_batch)
    ).trigger(**trigger)
    return writer.start(outputMode="update", checkpointLocation=checkpoint)


@dataclass
class PlayStreamJob(ABC):
    """A streaming job that updates a result table as plays arrive.

    Its checkpoint and tables share one `folder` and are only valid together. After a restart,
    Spark replays the last batch, so `process` must be idempotent.
    """

    # Compact a date partition once it has files from more than this many writes.
    MOST_WRITES = 32

    spark: SparkSession
    folder: str

    def is_ready(self) -> bool:
        """Return whether the job is ready to consume plays."""
        return True

    def prepare(self, plays: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream itself, such as stateful aggregation."""
        return plays

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the result table."""

    def start(
        self, plays: DataFrame, interval: str | None = None
    ) -> StreamingQuery | None:
        """Start or resume the job. If it is not ready, return None without consuming any plays."""
        if not self.is_ready():
            return None
        return start_foreach_batch(
            self.prepare(plays), self.process, f"{self.folder}/checkpoint", interval
        )

    def catch_up(self, plays: DataFrame) -> DataFrame:
        """Process all available plays, stop, and return the result table."""
        if query := self.start(plays):
            query.awaitTermination()
        return self.result()

    def _flat(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema)

    def _dated(
        self, name: str, schema: StructType, date_col: str, *cluster_by: str
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, date_col, cluster_by
        )


@dataclass
class DimensionJoinJob(PlayStreamJob):
    """A job that joins plays to songs and users, and only starts if both dimensions have rows."""

    dimensions: Dimensions

    def is_ready(self) -> bool:
        return self.dimensions.are_ready()
