"""Grouped counts and table-level summary rows."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from playtally.schemas import LONG, build_schema
from playtally.workspace import materialize

CELLS_PER_TASK = 1_000_000


def count_by_keys(
    table: DataFrame, keys: Sequence[Column | str], name: str
) -> DataFrame:
    """Group `table` by `keys` and return the row counts in the column `name`."""
    return table.groupBy(*keys).agg(count("*").alias(name))


def preaggregate_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch and add a `copies` count, without a shuffle.

    Spark only applies partial aggregation before a shuffle on all grouping keys. Pre-aggregating
    also protects a shuffle on fewer keys from skew caused by a heavily duplicated row.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.schema.names
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.select(columns).append_column(
                "copies", counts["count_all"]
            ).to_batches()

    return rows.mapInArrow(aggregate_batches, build_schema(rows.schema, copies=LONG))


def build_summary_rows(
    table: DataFrame, rows: Iterable[Mapping[str, Column | str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `table` in one pass into the given summary `rows` for each `by` group.

    Each row maps column names to aggregate expressions or string literals. Without `by`, the rows
    are returned even if the table is empty.
    """
    row_structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    summary = table.groupBy(*by).agg(array(*row_structs).alias("entries"))
    return summary.select(*by, inline_outer("entries"))


def count_distinct_cube(
    rows: DataFrame, dimensions: Sequence[str], key: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct count of `key` (as `keys`) and the totals of `sum_cols` per cube cell.

    `level` is a bitmask of the rolled-up dimensions, with the last dimension in the lowest bit.
    Rows are shuffled once by key, then rolled up within partitions one dimension at a time, so
    they are never expanded to all grouping sets at once. `rows` should be unique on `key` and
    `dimensions`. The input is materialized and counted first to size the partitions, because each
    task holds all the cells for its keys.
    """
    rows = materialize(rows.select(key, *dimensions, *sum_cols))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, rows.count() * 2 ** len(dimensions) // CELLS_PER_TASK
    )
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    cells = rows.repartition(num_partitions, key).withColumn("level", lit(0))
    for dimension in dimensions:
        rollup_bit = col("_rolled")
        rollup_cols = {
            dimension: when(rollup_bit == 0, col(dimension)),
            "level": 2 * col("level") + rollup_bit,
        }
        cells = (
            cells.withColumn("_rolled", explode(array(lit(0), lit(1))))
            .withColumns(rollup_cols)
            .groupBy(key, "level", *dimensions)
            .agg(lit(1).alias("keys"), *sum_exprs)
        )
    return cells.groupBy("level", *dimensions).agg(
        F.sum("keys").alias("keys"), *sum_exprs
    )
