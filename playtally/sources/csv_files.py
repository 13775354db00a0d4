"""Read CSV files with differing schemas into *raw records*, which `csv_records` casts to types.

Spark's CSV source maps columns by position, using one schema for all files, and does not expose
a record's position in its file. Raw records preserve both the per-file header and the position:

- `object_key`: the source file.
- `record_number`: the 1-based position in the file. Row 0 is the header.
- `header` and `fields`: arrays of the file's column names and the record's unquoted values.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.functions.aggregates import total
from playtally.functions.csv_text import extract_header, split_fields, split_records
from playtally.schemas import STRING
from playtally.sources.csv_streams import (
    PIECE_BYTES,
    UnreadableFile,
    opened,
    record_pieces,
)
from playtally.sources.folders import TaskFolder, list_files
from playtally.sources.paths import StoragePath
from playtally.workspace import materialize

RECORDS_PER_SLICE = 2000
BYTES_PER_TASK = 64 << 20
FILES_PER_TASK = 1000

_SLICES_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "header": pa.binary(),
        "texts": pa.list_(pa.binary()),
        "start": pa.int64(),
    }
)


def _slices_to_raw_records(slices: DataFrame) -> DataFrame:
    """Explode each slice's `texts` into raw records, numbered from its `start` offset."""
    return slices.select("*", posexplode_outer("texts").alias("place", "text")).select(
        "object_key",
        (col("start") + coalesce("place", lit(0))).cast("long").alias("record_number"),
        "header",
        split_fields(col("text").cast(STRING)).alias("fields"),
    )


def split_files(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Parse a DataFrame with one `object_key` and `body` per file into raw records.

    An empty file yields only row 0, with an empty header. If `tasks` is set, records are sliced
    and repartitioned across that many tasks so that a large file is parsed in parallel.
    """
    body, start = col("body"), col("start")
    slices = files.select(
        "object_key",
        coalesce(split_fields(extract_header(body)), array()).alias("header"),
        split_records(body).alias("texts"),
        lit(0).alias("start"),
    )
    if tasks:
        last_index = greatest(size("texts") - 1, lit(0))
        slices = (
            slices.withColumn(
                "start", explode(sequence(start, last_index, lit(RECORDS_PER_SLICE)))
            )
            .withColumn("texts", F.slice("texts", start + 1, RECORDS_PER_SLICE))
            .repartition(tasks, "object_key", start)
        )
    return _slices_to_raw_records(slices)


def _read_file_slices(
    folder: TaskFolder, key: str, report_unreadable: bool
) -> Iterator[tuple]:
    header, record_count = b"", 0
    try:
        with opened(folder, key) as stream:
            for records in filter(None, record_pieces(stream)):
                header = header or records[0]
                for start in range(0, len(records), RECORDS_PER_SLICE):
                    yield key, header, records[
                        start : start + RECORDS_PER_SLICE
                    ], record_count + start
                record_count += len(records)
        if not record_count:
            yield key, header, [], 0
    except UnreadableFile as error:
        if not report_unreadable:
            raise
        message = str(error).replace('"', '""')
        yield key, None, [f'"{message}"'.encode()], max(record_count, 1)


def read_files(
    files: DataFrame, folder: StoragePath, *, report_unreadable: bool = False
) -> DataFrame:
    """Read raw records from exactly the files in the materialized listing `files`.

    Files may be plain or gzipped, and of any size. An unreadable file fails the job unless
    `report_unreadable` is set, in which case its last record has a null `header` and the error
    message as its only field.
    """
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folder = TaskFolder(uri)
        buffer = []
        buffered_bytes = 0
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            for file_slice in _read_file_slices(task_folder, key, report_unreadable):
                buffer.append(file_slice)
                buffered_bytes += sum(map(len, file_slice[2]))
                if buffered_bytes > PIECE_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), _SLICES_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), _SLICES_SCHEMA)

    file_count, total_bytes, max_file_bytes = files.agg(
        count("*"), total("size_bytes"), F.max("size_bytes")
    ).first()
    parallelism = folder.spark.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, file_count),
        file_count // FILES_PER_TASK,
        total_bytes // BYTES_PER_TASK,
    )
    slices = files.repartition(num_partitions, "object_key").mapInArrow(
        read_partition, from_arrow_schema(_SLICES_SCHEMA)
    )
    # Slicing is cheap but parsing is expensive, so spread a large file's slices across tasks.
    if file_count and max_file_bytes > BYTES_PER_TASK:
        slices = slices.repartition(
            max(num_partitions, parallelism), "object_key", "start"
        )
    header = col("header").cast(STRING)
    column_names = when(header == "", array()).otherwise(split_fields(header))
    return _slices_to_raw_records(slices.withColumn("header", column_names))


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a single file, or recursively from all files in a folder."""
    folder = StoragePath(spark, path)
    if not folder.exists():
        raise FileNotFoundError(path)
    if folder.is_folder():
        return read_files(materialize(list_files(folder)), folder)
    parent, _, file_name = folder.uri.rpartition("/")
    folder = StoragePath(spark, parent)
    listing = list_files(folder, subfolders=False).where(col("object_key") == file_name)
    return read_files(materialize(listing), folder)
