"""Parse raw records from `csv_files` into typed columns and separate valid from invalid records.

A record is *invalid* if it has more fields than its header, or a non-missing value that cannot be
parsed as its column's type. A record with too few fields is valid and is padded with nulls.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    assert_true,
    col,
    explode,
    format_string,
    get,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from playtally.functions.columns import pushdown_barrier
from playtally.functions.csv_text import NULL_TOKENS, try_parse_as, null_if_missing
from playtally.operators.joins import skew_safe_join
from playtally.schemas import LONG, STRING, TIMESTAMP_NTZ, SchemaError

RECORD_LOCATION_COLUMNS = ("object_key", "record_number")
UNREADABLE = "unreadable_file"

_PARSE_ERROR_REASONS = {LONG: "bad_integer", TIMESTAMP_NTZ: "bad_time"}


def field_text(name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the raw text of column `name`, or null if the value or the column is missing."""
    field_index = (array_position("header", name) - 1).cast("int")
    return null_if_missing(get("fields", field_index), null_tokens)


def drop_header_rows(raw_df: DataFrame) -> DataFrame:
    """Filter the header rows out of the raw records."""
    return raw_df.filter(col("record_number") > 0)


def parse_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's location, typed `values`, and first error, if any, as `problem`.

    Columns are resolved by name. A field's metadata may override the source column name (`header`),
    the null tokens (`missing`), and the format of non-ISO timestamps (`pattern`).
    """

    def build_error(
        reason: str, column: str | None = None, text: Column | None = None
    ) -> Column:
        return struct(
            lit(reason).alias("reason"),
            lit(column).cast(STRING).alias("column_name"),
            lit(text).cast(STRING).alias("field_text"),
            "header",
            "fields",
        )

    text_cols, value_cols, typed_cols = {}, {}, []
    first_error = when(
        isnull("header"), build_error(UNREADABLE, text=get("fields", 0))
    ).when(size("fields") > size("header"), build_error("surplus_fields"))
    for position, field in enumerate(schema):
        text, value = col(f"text_{position}"), col(f"value_{position}")
        options = {
            "header": field.name,
            "missing": NULL_TOKENS,
            "pattern": None,
            **field.metadata,
        }
        text_cols[f"text_{position}"] = field_text(
            options["header"], options["missing"]
        )
        value_cols[f"value_{position}"] = try_parse_as(
            text, field.dataType, options["pattern"]
        )
        typed_cols.append(value.alias(field.name))
        if field.dataType != STRING:
            error = build_error(
                _PARSE_ERROR_REASONS.get(field.dataType, "bad_value"), field.name, text
            )
            first_error = first_error.when(text.isNotNull() & value.isNull(), error)
    return (
        drop_header_rows(raw_df)
        .withColumns(text_cols)
        .withColumns(value_cols)
        .select(
            *RECORD_LOCATION_COLUMNS,
            pushdown_barrier(values=struct(*typed_cols), problem=first_error),
        )
    )


def get_valid_records(parsed_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the `object_key`, `record_number` and typed columns of the valid records.

    With `strict`, an invalid record fails the read with an error that names its file.
    """
    is_valid = col("problem").isNull()
    if strict:
        message = format_string(
            "bad record %d in %s: %s", "record_number", "object_key", to_json("problem")
        )
        is_valid = assert_true(is_valid, message).isNull()
    return parsed_df.filter(is_valid).select(*RECORD_LOCATION_COLUMNS, "values.*")


def get_complete_file_records(parsed_df: DataFrame) -> DataFrame:
    """Apply `get_valid_records` to materialized records, excluding files that failed mid-read."""
    unreadable_df = parsed_df.filter(col("problem.reason") == UNREADABLE).select(
        "object_key"
    )
    valid_df = get_valid_records(parsed_df)
    return (
        valid_df
        if unreadable_df.isEmpty()
        else skew_safe_join(valid_df, unreadable_df, "object_key", "left_anti")
    )


def get_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid records with their location, reason and raw fields for later repair."""
    return parsed_df.filter(col("problem").isNotNull()).select(
        *RECORD_LOCATION_COLUMNS, "problem.*"
    )


def read_records(
    raw_df: DataFrame, schema: StructType, *, strict: bool = False
) -> DataFrame:
    """Parse raw records and return the valid ones with only the columns of `schema`."""
    return get_valid_records(parse_records(raw_df, schema), strict=strict).drop(
        *RECORD_LOCATION_COLUMNS
    )


def with_extra_columns(
    raw_df: DataFrame,
    schema: StructType,
    reserved: Collection[str] = (),
    limit: int | None = None,
) -> StructType:
    """Return `schema` extended with a string field for every other column found in any header.

    Spark column names are case-insensitive, so an extra name that collides with an existing or
    `reserved` name is suffixed with underscores. Raises SchemaError if there are more than `limit`
    distinct names, which suggests that some files have no header.
    """
    headers_df = raw_df.filter(col("record_number") == 0).select(
        explode("header").alias("name")
    )
    distinct_df = (
        headers_df.distinct()
        if limit is None
        else headers_df.distinct().limit(limit + 1)
    )
    header_names = {row.name for row in distinct_df.collect()}
    if limit is not None and len(header_names) > limit:
        raise SchemaError(
            f"over {limit} different column names; do all files have a header?"
        )
    used_names = {
        name.lower()
        for name in ("", *RECORD_LOCATION_COLUMNS, *reserved, *schema.names)
    }
    extended_schema = StructType(list(schema))
    for header in sorted(header_names - set(schema.names)):
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        extended_schema.add(StructField(name, STRING, metadata={"header": header}))
    return extended_schema
