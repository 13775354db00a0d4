"""Delivery checks for play data: file profiles, duplicate files and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    concat,
    count,
    count_if,
    datediff,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from playtally.functions.aggregates import safe_divide
from playtally.functions.csv_text import try_parse_as
from playtally.functions.times import date_of
from playtally.operators.counting import count_by_keys, build_summary_rows
from playtally.operators.joins import skew_safe_join
from playtally.plays import filter_timestamped_plays, with_listen_date
from playtally.sources.csv_records import field_text
from playtally.workspace import materialize

# Files under this prefix have already been processed.
ARCHIVE_PREFIX = "archive/"


def filter_unarchived_files(files: DataFrame) -> DataFrame:
    """Return the files that have not been archived."""
    return files.filter(~col("object_key").startswith(ARCHIVE_PREFIX))


def build_file_manifest(listing: DataFrame) -> DataFrame:
    """Return each listed file with its key in a flat archive, flagging key collisions."""
    object_key = col("object_key")
    manifest = listing.select(
        object_key,
        "size_bytes",
        (~object_key.contains("/")).alias("top_level"),
        object_key.startswith(ARCHIVE_PREFIX).alias("archived"),
        concat(lit(ARCHIVE_PREFIX), substring_index(object_key, "/", -1)).alias(
            "archive_key"
        ),
    )
    collision_flags = manifest.groupBy("archive_key").agg(
        (count("*") > 1).alias("collides")
    )
    return skew_safe_join(manifest, collision_flags, "archive_key")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return byte-identical duplicates of non-empty files; `original_key` is the first to land.

    File contents are read once and only their SHA-256 digests are shuffled.
    """
    digests = materialize(
        files.filter(col("body") != "").select(
            "object_key",
            "landed_at",
            octet_length("body").cast("long").alias("size_bytes"),
            sha2("body", 256).alias("digest"),
        )
    )
    original_key = F.min(struct("landed_at", "object_key"))["object_key"].alias(
        "original_key"
    )
    return (
        skew_safe_join(digests, digests.groupBy("digest").agg(original_key), "digest")
        .filter(col("object_key") != col("original_key"))
        .select("object_key", "landed_at", "original_key", "size_bytes")
    )


def profile_files(raw_records: DataFrame, schema: StructType) -> DataFrame:
    """Report header presence and missing and invalid value counts per file and `schema` column."""
    is_record = col("record_number") > 0
    field_texts = raw_records.withColumns(
        {f"text_{index}": field_text(name) for index, name in enumerate(schema.names)}
    )

    def profile_column(index: int) -> dict:
        field = schema[index]
        text = col(f"text_{index}")
        is_invalid = text.isNotNull() & try_parse_as(text, field.dataType).isNull()
        return {
            "column_name": field.name,
            "in_header": bool_or(~is_record & array_contains("header", field.name)),
            "record_count": count_if(is_record),
            "missing_count": count_if(is_record & text.isNull()),
            "invalid_count": count_if(is_record & is_invalid),
        }

    return build_summary_rows(
        field_texts, map(profile_column, range(len(schema))), by=["object_key"]
    )


def summarize_late_arrivals(plays: DataFrame) -> DataFrame:
    """Return the play count and cumulative share by listen date and arrival lag in days."""
    lag_days = datediff(date_of("landed_at"), "listen_date").alias("lag_days")
    counts = count_by_keys(
        with_listen_date(filter_timestamped_plays(plays)),
        ["listen_date", lag_days],
        "play_count",
    )
    date_window = Window.partitionBy("listen_date")
    play_sum = F.sum("play_count")
    return counts.withColumn(
        "complete_share",
        safe_divide(
            play_sum.over(date_window.orderBy("lag_days")), play_sum.over(date_window)
        ),
    )
