"""Ranking, pagination, row indexing and running totals without single-task sorts of whole groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from playtally.functions.columns import named
from playtally.operators.joins import skew_safe_join
from playtally.workspace import materialize

# Pages that end within this many rows use a per-partition top-N instead of a full sort.
SHALLOW_PAGE_ROWS = 10_000


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last, as relational databases usually sort."""
    return [named(name).asc_nulls_last() for name in columns]


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `rank` column.

    Spark pushes limits of up to 1,000 below the shuffle, so each task shuffles only its top rows
    even for a large group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def with_row_index(
    rows: DataFrame, order: Sequence[str], name: str = "index"
) -> DataFrame:
    """Prepend a consecutive, 0-based row index in ascending `order`.

    Each range partition is numbered independently, then offset using the partition row counts.
    The partitions are materialized first so that a retry cannot change their boundaries.
    """
    # Also sort by source partition ID so that many equal rows can span several range partitions.
    sorted_df = rows.withColumn("_range", spark_partition_id()).orderBy(
        *ascending(order), "_range"
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - min_row_id
        rows_before += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return indexed_df.select(
        (col("_serial") + offset).alias(name), *map(named, rows.columns)
    )


def page(rows: DataFrame, order: Sequence[str], number: int, size: int) -> DataFrame:
    """Return page `number` (1-based) of `rows` in ascending `order`, with a 0-based `position`.

    Pagination is stable as long as `order` has no ties between distinct rows.
    """
    if number < 1 or size < 1:
        raise ValueError("page number and size start at 1")
    start, end = (number - 1) * size, number * size
    if end <= SHALLOW_PAGE_ROWS:
        position = row_number().over(Window.orderBy(*ascending(order))) - 1
        top_rows = rows.orderBy(*ascending(order)).limit(end)
        indexed_df = top_rows.select(position.cast("long").alias("position"), "*")
    else:
        indexed_df = with_row_index(rows, order, "position")
    return indexed_df.filter(col("position").between(start, end - 1))


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    group_cols: Sequence[str],
    block_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the running total of `value` within each group, ordered by `block_col` and then `order`.

    Each block is summed independently and offset by the total of the preceding blocks, so a window
    partition holds either one block's rows or one total per block.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*group_cols, block_col)
        .agg(F.sum(value).alias("_block_total"))
        .select(
            *group_cols,
            block_col,
            F.sum("_block_total").over(preceding_window).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, block_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = skew_safe_join(
        rows, offsets, [*group_cols, block_col], match_nulls=True
    )
    running_total = F.sum(value).over(running_window) + coalesce("_offset", lit(0))
    return with_offsets.withColumn(name, running_total).drop("_offset")
