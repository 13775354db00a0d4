"""Schemas for the input tables and the KPI table.

All columns are nullable and no table has a primary key. Timestamps have no time zone.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLAY_RECORDS_SCHEMA = build_schema(
    user_id=LONG, track_id=STRING, listen_time=TIMESTAMP_NTZ
)
PLAYS_SCHEMA = build_schema(
    PLAY_RECORDS_SCHEMA, source_file=STRING, landed_at=TIMESTAMP_NTZ
)
SONGS_SCHEMA = build_schema(
    id=LONG,
    track_id=STRING,
    artists=STRING,
    album_name=STRING,
    track_name=STRING,
    popularity=LONG,
    duration_ms=LONG,
    track_genre=STRING,
)
USERS_SCHEMA = build_schema(
    user_id=LONG,
    user_name=STRING,
    user_age=LONG,
    user_country=STRING,
    created_at=STRING,
)
RAW_FILES_SCHEMA = build_schema(object_key=STRING, landed_at=TIMESTAMP_NTZ, body=STRING)
CREW_RESPONSES_SCHEMA = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP_NTZ, status_code=INT, body=STRING
)
KPI_SCHEMA = build_schema(
    track_genre=STRING,
    listen_count=LONG,
    avg_track_duration_sec=DOUBLE,
    popularity_index=DOUBLE,
    most_popular_track=STRING,
    stream_hour=INT,
    unique_listeners=LONG,
    top_artists=STRING,
    track_diversity_index=DOUBLE,
    kpi_type=STRING,
)

# Deduplication key: rows that match on these columns are the same play.
PLAY_KEY = ("user_id", "track_id", "listen_time")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a SchemaError listing any of `columns` that are missing from `df`."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"{table_name} has no column {', '.join(missing_columns)}; it has {df.columns}"
        )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise a SchemaError unless `df` has every column in `schema` with the expected type."""
    require_columns(df, schema.names, table_name)
    type_mismatches = [
        f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if (actual_type := df.schema[field.name].dataType) != field.dataType
    ]
    if type_mismatches:
        raise SchemaError(f"in {table_name}, {'; '.join(type_mismatches)}")
