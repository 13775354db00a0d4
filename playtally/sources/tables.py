"""Job output tables, stored as plain Parquet folders.

A job may stop at any point and be restarted, so every write here is safe to retry; see
`commits`. Each table has one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playtally.schemas import STRING, empty_table
from playtally.sources.commits import (
    KEEP_VERSIONS,
    DataFolder,
    Replacement,
    count_writes,
)
from playtally.workspace import scratch_path

TableTransform = Callable[[DataFrame], DataFrame]


class Table(Protocol):
    """The interface for a job's source and target tables; see `ParquetTable` and `JdbcTable`."""

    def read(self) -> DataFrame:
        """Read the stored rows."""

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""

    def snapshot(self) -> DataFrame:
        """Return a snapshot of the current rows, for a plan that scans them more than once."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's schema and data with `df`."""

    def update(self, transform: TableTransform) -> None:
        """Apply `transform` to the stored rows and overwrite the table with the result."""

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df`, unless `load_id` has already been committed."""


class ParquetTable:
    """An unpartitioned Parquet table. With a `schema`, it reads as empty until it is written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keep_versions: int | None = KEEP_VERSIONS,
    ) -> None:
        self.spark, self.schema = spark, schema
        self.folder = DataFolder(spark, path, keep_versions)

    def read(self) -> DataFrame:
        """Read the stored rows."""
        reader = self.spark.read.format("parquet")
        if self.schema is None:
            return self.folder.read(reader)
        if not self.folder.names():
            return empty_table(self.spark, self.schema)
        return self.folder.read(reader.schema(self.schema))

    def is_empty(self) -> bool:
        """Return whether the table has no rows or doesn't exist yet."""
        return not self.folder.names() or self.read().isEmpty()

    def snapshot(self) -> DataFrame:
        """Delegate to `read`, which already pins the file listing."""
        return self.read()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        self.folder.recover()
        if not self.folder.names():
            self.replace(empty_table(self.spark, schema))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's schema and data with `df`."""
        self.folder.replace(lambda: (df.write.format("parquet"), None))

    def update(self, transform: TableTransform, change_id: str | None = None) -> None:
        """Rewrite the table with `transform`, unless `change_id` has already been committed."""
        self.folder.replace(
            lambda: (transform(self.read()).write.format("parquet"), None), change_id
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df`, unless `load_id` has already been committed."""
        self.folder.append(df.write.format("parquet"), load_id)


def scratch_table(
    spark: SparkSession, label: str, schema: StructType | None = None
) -> ParquetTable:
    """Return a new table in the shared scratch folder."""
    return ParquetTable(spark, scratch_path(spark, label), schema)


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[str]:
    """Collect the distinct non-null dates as ISO strings; their low cardinality makes this safe."""
    dates_df = (
        df.select(date_col).toDF("day").distinct().select(col("day").cast(STRING))
    )
    return sorted(row.day for row in dates_df.collect() if row.day is not None)


class DatePartitionedTable:
    """A Parquet table partitioned by date, so that individual dates can be read and overwritten.

    Files are sorted by `cluster_by`, so that filters on those columns skip most of a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_col: str,
        cluster_by: Sequence[str] = (),
        keep_versions: int | None = KEEP_VERSIONS,
    ) -> None:
        self.spark = spark
        self.folder = DataFolder(spark, path, keep_versions)
        self.schema = schema
        self.date = date_col
        self.cluster_by = cluster_by

    def dates(self) -> list[str]:
        """List the partition dates that have rows."""
        return [name.removeprefix(f"{self.date}=") for name in self.folder.names()]

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the partitions for `dates` (default: all) without listing files in the others."""
        partitions = [
            self._folder(date)
            for date in self.dates()
            if dates is None or date in dates
        ]
        if not partitions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.format("parquet").schema(self.schema)
        reader = reader.option("basePath", str(self.folder.path))
        return self.folder.read(reader, [""] if dates is None else partitions).select(
            *self.schema.names
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.folder.replace(lambda: (self._writer(df), None))

    def replace_dates(self, df: DataFrame, dates: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `df`, clear the rest of `dates`, and keep others."""
        self.folder.replace(lambda: (self._writer(df), list(map(self._folder, dates))))

    def update(
        self,
        find_dates: Callable[[], Collection[str]],
        transform: TableTransform,
        change_id: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Rewrite the partitions selected by `find_dates` with `transform`, once per `change_id`.

        `find_dates` may read the table. `transform` must not move rows outside the selected dates.
        If it leaves each date in a few evenly sized Spark partitions, `rebalance` can be disabled.
        """

        def prepare_replacement() -> Replacement:
            dates = find_dates()
            return self._writer(transform(self.read(dates)), rebalance), list(
                map(self._folder, dates)
            )

        self.folder.replace(prepare_replacement, change_id)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append `df` to its date partitions, unless `load_id` has already been committed."""
        self.folder.append(self._writer(df), load_id)

    def compact(
        self, dates: Collection[str], merge: TableTransform, max_writes: int
    ) -> None:
        """Use `merge` to compact each of `dates` with files from more than `max_writes` writes."""
        partition_paths = {
            date: self.folder.path / self._folder(date) for date in dates
        }
        if fragmented_dates := [
            date for date in dates if count_writes(partition_paths[date]) > max_writes
        ]:
            self.update(lambda: fragmented_dates, merge)

    def _folder(self, date: str) -> str:
        return f"{self.date}={date}"

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        balanced_df = df.hint("rebalance", self.date) if rebalance else df
        sorted_df = balanced_df.sortWithinPartitions(self.date, *self.cluster_by)
        return sorted_df.write.format("parquet").partitionBy(self.date)
