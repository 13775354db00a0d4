"""Aggregate expressions with the null handling and tie-breaking rules shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    concat_ws,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playtally.functions.columns import as_column

# 2^14 registers give a standard error of 0.8%, and small counts are exact.
SKETCH_PRECISION = 14


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def top_value(value: Column | str, weight: Column | str) -> Column:
    """Return the non-null `value` with the largest `weight`, breaking ties by lowest value.

    On rows already counted per value, this computes the mode while keeping one candidate per
    group in memory instead of all the group's values.
    """
    value = as_column(value)
    candidate = struct((-as_column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to decimal so that sums and products stay exact beyond 64 bits."""
    return as_column(value).cast("decimal(20,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def jaccard(intersection_size: str, left_size: str, right_size: str) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size divided by union size."""
    return safe_divide(
        intersection_size,
        as_column(left_size) + as_column(right_size) - as_column(intersection_size),
    )


def set_digest(*columns: str) -> Column:
    """Compute an order-independent 128-bit hash of a group of distinct rows in constant memory."""
    hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), *columns))) for seed in (0, 1))
    return concat_ws("-", *hash_parts)


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first, because the sketch doesn't support timestamps and skips empty strings.
    """
    value = as_column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def estimate_distinct(value: Column | str) -> Column:
    """Estimate the number of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(value))
