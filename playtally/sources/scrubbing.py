"""Permanently delete rows from stored files by key.

Spark finds the files with matching rows, and tasks rewrite only those files, atomically replacing
each at its original path. No file is removed and no backup of the deleted rows is kept. Rows are
matched by value rather than by position, so task retries are idempotent.
"""

import gzip
import re
import struct
import uuid
import zlib
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_set

from playtally.functions.csv_text import RAW_FIELD_PATTERN, try_parse_as
from playtally.operators.joins import skew_safe_join
from playtally.sources.csv_files import read_folder
from playtally.sources.csv_records import drop_header_rows, field_text
from playtally.sources.csv_streams import opened, record_pieces
from playtally.sources.folders import TaskFolder, object_key
from playtally.sources.paths import StoragePath
from playtally.sources.transfers import first_failure, for_each_file
from playtally.workspace import materialize

_BYTES_PER_CHECKSUM = 512


def _update_checksums(folder: TaskFolder, key: str, content_key: str | None) -> None:
    """Clear or regenerate the `.crc` sidecar file that Hadoop keeps for `key` on a local disk."""
    checksum_key = re.sub(r"[^/]+\Z", r".\g<0>.crc", key)
    if folder.holds(checksum_key):
        with folder.writer(checksum_key) as checksum_file:
            if content_key:
                checksum_file.write(struct.pack(">4sI", b"crc", _BYTES_PER_CHECKSUM))
                with folder.reader(content_key) as data_file:
                    while chunk := data_file.read(_BYTES_PER_CHECKSUM):
                        checksum_file.write(struct.pack(">I", zlib.crc32(chunk)))


def _rewrite_files(
    files_df: DataFrame,
    folder: StoragePath,
    copy_fn: Callable[[TaskFolder, dict, pa.NativeFile], None],
) -> None:
    def rewrite_file(task_folder: TaskFolder, file: dict) -> str:
        key = file["object_key"]
        temp_key = f"_uploads/{uuid.uuid4().hex}"
        with task_folder.writer(temp_key) as target:
            copy_fn(task_folder, file, target)
        _update_checksums(task_folder, key, None)
        task_folder.store.move(task_folder.path(temp_key), task_folder.path(key))
        _update_checksums(task_folder, key, key)
        return "rewritten"

    if failure := first_failure(
        for_each_file(materialize(files_df), rewrite_file, folder)
    ):
        raise OSError(f"could not rewrite {failure}")


def scrub_parquet(folder: StoragePath, keys_df: DataFrame) -> None:
    """Delete rows that match the single-column `keys_df` from all Parquet files under `folder`."""
    (key_column,) = keys_df.columns

    def copy_retained_rows(
        task_folder: TaskFolder, file: dict, target: pa.NativeFile
    ) -> None:
        source = pq.ParquetFile(
            task_folder.path(file["object_key"]), filesystem=task_folder.store
        )
        uses_int96 = any(column.physical_type == "INT96" for column in source.schema)
        writer = pq.ParquetWriter(
            target, source.schema_arrow, use_deprecated_int96_timestamps=uses_int96
        )
        delete_keys = pa.array(file["values"])
        with source, writer:
            for batch in source.iter_batches():
                writer.write(
                    batch.filter(pc.invert(pc.is_in(batch[key_column], delete_keys)))
                )

    if folder.exists():
        df = folder.spark.read.schema(keys_df.schema).parquet(
            str(folder), recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        df = df.select(object_key(folder).alias("object_key"), key_column)
        matches_by_file = skew_safe_join(df, keys_df, key_column, "left_semi").groupBy(
            "object_key"
        )
        _rewrite_files(
            matches_by_file.agg(collect_set(key_column).alias("values")),
            folder,
            copy_retained_rows,
        )


def scrub_csv(folder: StoragePath, keys_df: DataFrame) -> None:
    """Delete records that match the single-column `keys_df` from all CSV files under `folder`.

    The header and all other records, including invalid ones, are preserved verbatim.
    """
    (key_field,) = keys_df.schema

    def copy_retained_rows(
        task_folder: TaskFolder, file: dict, target: pa.NativeFile
    ) -> None:
        field_regex = re.compile(RAW_FIELD_PATTERN.encode())
        key_slice = slice(file["place"] - 1, file["place"])
        delete_keys = {
            template.format(text).encode()
            for text in file["texts"]
            for template in ("{}", '"{}"')
        }
        with opened(task_folder, file["object_key"]) as source:
            records = chain.from_iterable(record_pieces(source))
            with (
                gzip.open(target, "wb") if isinstance(source, gzip.GzipFile) else target
            ) as writer:
                for index, record in enumerate(records):
                    if index == 0 or delete_keys.isdisjoint(
                        field_regex.findall(b"," + record)[key_slice]
                    ):
                        writer.write(
                            record + (b"\r\n" if record.endswith(b"\r") else b"\n")
                        )

    if folder.exists():
        df = drop_header_rows(read_folder(folder.spark, str(folder))).select(
            "object_key",
            array_position("header", key_field.name).alias("place"),
            field_text(key_field.name).alias("written"),
            try_parse_as(col("written"), key_field.dataType).alias(key_field.name),
        )
        matches_by_file = skew_safe_join(
            df, keys_df, key_field.name, "left_semi"
        ).groupBy("object_key", "place")
        _rewrite_files(
            matches_by_file.agg(collect_set("written").alias("texts")),
            folder,
            copy_retained_rows,
        )
