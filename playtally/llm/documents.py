"""Shared helpers and conventions for document operators.

A documents DataFrame has at least the columns `doc_id` and `text`. Unless an operator states
otherwise:

- every row is one document, even if its `doc_id` is null or the row is a duplicate;
- null text is treated as empty, and text is processed in full regardless of length;
- other columns pass through, except that an output column overwrites one of the same name;
- an empty input produces an empty result.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from playtally.functions.columns import unique_column_name
from playtally.llm.arrays import flat, iter_chunk_slices
from playtally.operators.joins import skew_safe_join

# Number of input bytes that a task expands into working arrays at a time.
CHUNK_BYTES = 4 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def valid_utf8_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of `text`, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def row_key() -> Column:
    """Return a non-null join key made of `doc_id` and a hash of `text`."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def join_on_row_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `documents` to `results`, whose `row` column must contain unique `row_key` values."""
    join_key = unique_column_name("row", documents, results)
    results = results.withColumnRenamed("row", join_key)
    keyed = documents.drop(*results.columns).withColumn(join_key, row_key())
    return skew_safe_join(keyed, results, join_key, how, match_nulls=True).drop(
        join_key
    )


def chunked_udf(
    return_type: pa.DataType,
    func_factory: Callable[[], ArrayFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps non-null strings or binaries in chunks of about `chunk_bytes`.

    Each task calls `func_factory` once to get the mapping function, so models and caches are reused
    for the lifetime of the task.
    """

    @arrow_udf(from_arrow_type(return_type))
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(flat(batch)[1], chunk_bytes):
                yield func(batch[chunk_slice])

    return map_chunks


def elementwise_udf(
    return_type: pa.DataType, func: Callable
) -> Callable[[Column], Column]:
    """Create a `chunked_udf` that applies `func` to each string or bytes value."""
    return chunked_udf(
        return_type,
        lambda: lambda values: pa.array(
            list(map(func, values.to_pylist())), return_type
        ),
    )
