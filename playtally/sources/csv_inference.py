"""Schema inference for CSV sources, based on all values rather than a sample."""

from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from playtally.functions.csv_text import (
    to_decimal,
    to_integer,
    to_time,
    try_parse_as,
    null_if_missing,
)
from playtally.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP_NTZ
from playtally.sources.csv_records import read_records, with_extra_columns

# When profiling, each value is classified by the first parser that accepts it.
PARSERS_BY_KIND = {
    "integer": to_integer,
    "decimal": to_decimal,
    "time": to_time,
    "text": lambda text: text,
}
# A column is read as the first type that all its values parse as, falling back to string.
CANDIDATE_TYPES = (BOOLEAN, LONG, DOUBLE, TIMESTAMP_NTZ)


def _explode_cells(raw_records: DataFrame) -> DataFrame:
    is_header = col("record_number") == 0
    text = when(~is_header, null_if_missing(get("fields", "place")))
    return raw_records.select(
        "*", posexplode("header").alias("place", "column_name")
    ).select("column_name", is_header.alias("is_header"), text.alias("text"))


def profile_column_types(raw_records: DataFrame) -> DataFrame:
    """Return each column's file count, value counts by type, and inferred type."""
    cells = _explode_cells(raw_records)
    value_kind = coalesce(
        *(
            when(parser(col("text")).isNotNull(), name)
            for name, parser in PARSERS_BY_KIND.items()
        )
    )
    counts = (
        cells.withColumn("kind", value_kind)
        .groupBy("column_name")
        .agg(
            count_if("is_header").alias("file_count"),
            *(
                count_if(col("kind") == name).alias(f"{name}_count")
                for name in PARSERS_BY_KIND
            ),
        )
    )
    integer_count, decimal_count, time_count, text_count = (
        col(f"{name}_count") for name in PARSERS_BY_KIND
    )
    value_count = integer_count + decimal_count + time_count + text_count
    inferred_type = (
        when(value_count == 0, "empty")
        .when(value_count == integer_count, "integer")
        .when(value_count == integer_count + decimal_count, "decimal")
        .when(value_count == time_count, "time")
        .otherwise("text")
    )
    return counts.withColumn("inferred_type", inferred_type)


def infer_schema(raw_records: DataFrame) -> StructType:
    """Infer a merged schema for all files, sorted by name, with the narrowest type per column."""
    schema = with_extra_columns(raw_records, StructType())
    text = col("text")
    type_matches = array(
        *(
            bool_and(try_parse_as(text, data_type).isNotNull())
            for data_type in CANDIDATE_TYPES
        )
    )
    matches_by_column = dict(
        _explode_cells(raw_records)
        .filter(text.isNotNull())
        .groupBy("column_name")
        .agg(type_matches)
        .collect()
    )
    for field in schema:
        field.dataType = next(
            compress(
                CANDIDATE_TYPES, matches_by_column.get(field.metadata["header"], [])
            ),
            STRING,
        )
    return schema


def read_inferred(raw_records: DataFrame) -> DataFrame:
    """Parse raw records with an inferred schema. Only records with too many fields are dropped."""
    return read_records(raw_records, infer_schema(raw_records))
