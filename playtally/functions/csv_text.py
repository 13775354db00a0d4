"""Column expressions for parsing the CSV dialect of the input files.

Fields are comma-delimited and records end with LF or CRLF. A double-quoted field may contain both,
and escapes a quote by doubling it. Backslashes, spaces and other quotes (`Mix 12"`) are literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

from playtally.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP_NTZ

# Strings that represent null in pandas and spreadsheet exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "null",
    "NULL",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# These patterns behave the same in Java and Python. Possessive quantifiers keep matching
# linear-time and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
_CLOSED_FIELD = f'(?:{_QUOTED}|(?!")){_UNQUOTED}'
RECORD_PATTERN = rf"(?!\r?\n)(?=[\s\S]){_FIELD}(?:,{_FIELD})*+"
# Matches complete lines with no unclosed quote, so later input cannot change how they parse.
COMPLETE_LINES_PATTERN = rf"(?:{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\n)*+"
# Captures each raw field, including its quotes. The record must be prefixed with a comma.
RAW_FIELD_PATTERN = f",((?:{_QUOTED})?+[^,]*+)"

_RECORD = r"(?!\A\x{FEFF})" + RECORD_PATTERN
_INTEGER = r"\A-?[0-9]{1,18}(?:\.0)?\z"
_DECIMAL = r"\A-?[0-9]+\.[0-9]+\z"
_FLOAT = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIME = (
    r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def split_records(content: Column) -> Column:
    """Split file content into raw records, including the header, skipping BOM and empty lines."""
    is_simple = ~(
        content.contains('"')
        | content.contains("\r")
        | content.startswith("\N{BYTE ORDER MARK}")
    )
    lines = array_remove(split(content, "\n"), "")
    return when(is_simple, lines).otherwise(
        regexp_extract_all(content, lit(_RECORD), 0)
    )


def extract_header(content: Column) -> Column:
    """Return the raw header record, or null if the file has no records."""
    return regexp_substr(content, lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(RAW_FIELD_PATTERN), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def null_if_missing(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace `text` with null if it is one of `null_tokens`."""
    return when(~text.isin(*null_tokens), text)


def to_integer(text: Column) -> Column:
    """Parse up to 18 digits with an optional minus sign and `.0` suffix; return null otherwise."""
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast(LONG))


def to_decimal(text: Column) -> Column:
    """Parse an integer or a `digits.digits` decimal as a double; return null otherwise."""
    return when(text.rlike(f"{_DECIMAL}|{_INTEGER}"), text.try_cast(DOUBLE))


def to_float(text: Column) -> Column:
    """Parse a number with optional sign, point and exponent (`1e-05`); return null otherwise."""
    return when(text.rlike(_FLOAT), text.try_cast(DOUBLE))


def to_boolean(text: Column) -> Column:
    """Parse `true` or `false` case-insensitively; return null otherwise."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast(BOOLEAN))


def to_time(text: Column, pattern: str | None = None) -> Column:
    """Parse an ISO timestamp as `timestamp_ntz`, ignoring any UTC offset; return null if invalid.

    If given, the Spark datetime `pattern` is used as a fallback format.
    """
    iso_timestamp = regexp_extract(text, _TIME, 1).try_cast(TIMESTAMP_NTZ)
    if pattern is None:
        return iso_timestamp
    # The JSON reader is the only parser that neither fails on bad input nor applies a time zone.
    json_text = to_json(struct(text.alias("time")))
    fallback = from_json(
        json_text, "time timestamp_ntz", {"timestampNTZFormat": pattern}
    )
    return coalesce(iso_timestamp, fallback["time"])


def try_parse_as(
    text: Column, data_type: DataType, time_pattern: str | None = None
) -> Column:
    """Parse `text` as `data_type`, returning null for invalid values."""
    if data_type == STRING:
        return text
    if data_type == TIMESTAMP_NTZ:
        return to_time(text, time_pattern)
    parser = {LONG: to_integer, DOUBLE: to_float, BOOLEAN: to_boolean}.get(data_type)
    return parser(text) if parser else text.try_cast(data_type)
