"""Data profiling for CSV files with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from playtally.functions.aggregates import total
from playtally.functions.csv_text import try_parse_as, null_if_missing
from playtally.operators.counting import count_by_keys
from playtally.schemas import BOOLEAN, DOUBLE, LONG
from playtally.workspace import materialize

# A column's inferred type is the first of these that all its values parse as.
TYPES = {"boolean": BOOLEAN, "integer": LONG, "float": DOUBLE}


def profile_records(raw_records: DataFrame) -> DataFrame:
    """Return the inferred type, missing count and distinct count of each column in any header.

    Each row also includes the source's `record_count` and `duplicate_records`. Malformed records
    are counted too. Records are compared by column name and unquoted text, regardless of column
    order or file boundaries. A column absent from a file counts as missing for its records.
    """
    is_header = col("record_number") == 0
    cells = transform(
        "header",
        lambda name, index: struct(
            name.alias("column_name"),
            when(~is_header, null_if_missing(get("fields", index))).alias("text"),
        ),
    )
    # For duplicate column names, use the first occurrence.
    populated_cells = F.filter(
        cells,
        lambda cell, index: (is_header | cell["text"].isNotNull())
        & (array_position("header", cell["column_name"]) == index + 1),
    )
    group_cols = [
        is_header.alias("is_header"),
        sort_array(populated_cells).alias("cells"),
    ]
    distinct_records = materialize(count_by_keys(raw_records, group_cols, "copies"))
    record_count, distinct_count = (
        distinct_records.filter("NOT is_header")
        .agg(total("copies"), count("*"))
        .first()
    )

    text = col("text")
    inferred_type = when(count(text) == 0, "empty")
    for name, data_type in TYPES.items():
        inferred_type = inferred_type.when(
            count(try_parse_as(text, data_type)) == count(text), name
        )
    return (
        distinct_records.select(inline("cells"), "copies")
        .groupBy("column_name", text)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("column_name")
        .agg(
            inferred_type.otherwise("text").alias("inferred_type"),
            lit(record_count).cast(LONG).alias("record_count"),
            lit(record_count - distinct_count).cast(LONG).alias("duplicate_records"),
            (record_count - total(when(text.isNotNull(), col("copies")))).alias(
                "missing_count"
            ),
            count(text).alias("distinct_count"),
        )
    )
