"""Access to the service's tables, which are stored under a single folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.session import tune_session_for_input
from playtally.sources.csv_files import split_files
from playtally.sources.dimensions import Dimensions
from playtally.sources.paths import StoragePath
from playtally.sources.tables import ParquetTable

_STAR_SCHEMA_TABLES = ("plays", "songs", "users")
# When shuffled by track, a hot track's plays compress about this many times better than mixed ones.
_HOT_TRACK_DENSITY = 4


@dataclass(frozen=True)
class Dataset:
    """A folder with one Parquet file or directory, `<table>.parquet`, per table.

    Set `joined_by_track` for reports that join individual plays to their tracks. It uses smaller
    shuffle partitions, so that a task with part of a hot track stays within the usual row budget.
    """

    spark: SparkSession
    folder: str
    joined_by_track: bool = False

    def path(self, table: str) -> str:
        """Return the path of `table`."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def session(self) -> SparkSession:
        """The session that reads plays, songs and users, configured by `tune_session_for_input`."""
        sizes = (
            StoragePath(self.spark, self.path(table)).size()
            for table in _STAR_SCHEMA_TABLES
        )
        return tune_session_for_input(
            self.spark, sum(sizes), _HOT_TRACK_DENSITY if self.joined_by_track else 1
        )

    def _reader(self, table: str) -> DataFrameReader:
        return (self.session if table in _STAR_SCHEMA_TABLES else self.spark).read

    def stored(self, table: str) -> DataFrame:
        """Read `table` with the schema stored in its files instead of the declared schema."""
        return self._reader(table).parquet(self.path(table))

    def raw_files(self, table: str) -> DataFrame:
        """Read a table that stores one raw input file per row."""
        return self._declared(table, schemas.RAW_FILES_SCHEMA)

    def raw_records(self, table: str) -> DataFrame:
        """Split a table of raw files into CSV records; see `csv_files`."""
        files_df = self.raw_files(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        # Parsing costs more than a shuffle, so repartition if splits are few (e.g. one large file).
        has_few_splits = files_df.rdd.getNumPartitions() < 4 * parallelism
        return split_files(files_df, tasks=parallelism if has_few_splits else None)

    def _declared(self, table: str, schema: StructType) -> DataFrame:
        return self._reader(table).schema(schema).parquet(self.path(table))

    @property
    def plays(self) -> DataFrame:
        """The plays fact table, with one row per play event received."""
        return self._declared("plays", schemas.PLAYS_SCHEMA)

    @property
    def songs(self) -> DataFrame:
        """The song dimension, with one row per listing of a track under a genre."""
        return self._declared("songs", schemas.SONGS_SCHEMA)

    @property
    def users(self) -> DataFrame:
        """The user account dimension."""
        return self._declared("users", schemas.USERS_SCHEMA)

    @property
    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The star schema tables in the order that reports expect: plays, songs, users."""
        return self.plays, self.songs, self.users

    @property
    def dimensions(self) -> Dimensions:
        """The song and user tables, for jobs that re-read them for each run or batch."""
        return Dimensions(
            ParquetTable(self.session, self.path("songs"), schemas.SONGS_SCHEMA),
            ParquetTable(self.session, self.path("users"), schemas.USERS_SCHEMA),
        )

    @property
    def play_files(self) -> DataFrame:
        """The inbox's CSV files, with one row per file."""
        return self.raw_files("play_files")

    @property
    def crew_responses(self) -> DataFrame:
        """Saved responses from the sample JSON feed."""
        return self._declared("crew_responses", schemas.CREW_RESPONSES_SCHEMA)
