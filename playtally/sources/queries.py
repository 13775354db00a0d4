"""Queries over the raw CSV files in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.joins import union_with_labels
from playtally.plays import with_hour
from playtally.schemas import (
    PLAY_RECORDS_SCHEMA,
    SONGS_SCHEMA,
    STRING,
    USERS_SCHEMA,
    build_schema,
)
from playtally.sources.csv_inference import read_inferred, profile_column_types
from playtally.sources.csv_records import (
    get_invalid_records,
    get_valid_records,
    parse_records,
    read_records,
)
from playtally.sources.dataset import Dataset
from playtally.sources.tables import scratch_table

# The expected record schema for each table of raw files.
FILE_SCHEMAS = {
    "play_files": PLAY_RECORDS_SCHEMA,
    "song_files": SONGS_SCHEMA,
    "user_files": USERS_SCHEMA,
}


def read_play_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the valid records from play files of any layout, with source file, hour and device."""
    raw_df = Dataset(spark, data_dir).raw_records("play_files")
    plays = get_valid_records(
        parse_records(raw_df, build_schema(PLAY_RECORDS_SCHEMA, device=STRING)),
        strict=strict,
    )
    return with_hour(plays).select(
        "object_key", *PLAY_RECORDS_SCHEMA.names, "hour", "device"
    )


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their raw fields, and return their locations and reasons."""
    dataset = Dataset(spark, data_dir)
    invalid_by_table = {
        name: get_invalid_records(parse_records(dataset.raw_records(name), schema))
        for name, schema in FILE_SCHEMAS.items()
    }
    quarantine = scratch_table(spark, "rejected_records")
    quarantine.replace(union_with_labels("table_name", invalid_by_table))
    return quarantine.read().drop("header", "fields")


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV source's columns with their inferred types and supporting statistics."""
    dataset = Dataset(spark, data_dir)
    profiles = {
        name: profile_column_types(dataset.raw_records(name)) for name in FILE_SCHEMAS
    }
    return union_with_labels("table_name", profiles)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the song export using schema inference."""
    return read_inferred(Dataset(spark, data_dir).raw_records("song_files"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the users table with the user export; only the export has a `tier` column."""
    dataset = Dataset(spark, data_dir)
    export_df = read_records(
        dataset.raw_records("user_files"), build_schema(USERS_SCHEMA, tier=STRING)
    )
    return union_with_labels("origin", {"table": dataset.users, "export": export_df})
