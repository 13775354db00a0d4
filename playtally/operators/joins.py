"""Joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playtally.functions.columns import all_not_null, named, unique_column_name
from playtally.schemas import SchemaError, require_columns


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared key columns, allowing a hot key to be split across tasks.

    `how` is inner, left, left_semi or left_anti. Columns from `left` come first, in their order.

    Spark broadcasts a side if it is small enough; otherwise AQE splits skewed partitions at
    runtime. Splitting requires the join to have its own shuffles, but a plain equi-join shares
    them with an adjacent aggregation on the same key. Null-safe equality avoids this by
    partitioning on derived expressions, and is equivalent once null keys are filtered from
    `right`. Consecutive lookups on the same key would still share a shuffle, so combine their
    lookup tables first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {
        key: unique_column_name(f"key_{index}", left, right)
        for index, key in enumerate(join_keys)
    }
    right = right.withColumnsRenamed(aliases)
    if not match_nulls:
        right = right.filter(all_not_null(*aliases.values()))
        if how in ("inner", "left_semi"):
            left = left.filter(all_not_null(*join_keys))
    condition = [named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()]
    return left.join(right, condition, how).drop(*aliases.values())


def join_tables(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    *,
    match_nulls: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner-join two tables and keep all columns, with those from `left` first.

    A join key with the same name on both sides appears once. Other overlapping column names get
    `suffixes`. Duplicate keys produce one row per matching pair; null keys match only when
    `match_nulls` is set.
    """
    right_key = right_key or left_key
    require_columns(left, [left_key], "the left table")
    require_columns(right, [right_key], "the right table")
    right_names = [name for name in right.columns if not name == left_key == right_key]
    overlapping_names = {name.lower() for name in left.columns} & {
        name.lower() for name in right_names
    }

    def disambiguate(name: str, suffix: str) -> str:
        return name + suffix if name.lower() in overlapping_names else name

    join_key = disambiguate(left_key, suffixes[0])
    right_cols = [
        named(name).alias(disambiguate(name, suffixes[1])) for name in right_names
    ]
    joined = skew_safe_join(
        left.toDF(*(disambiguate(name, suffixes[0]) for name in left.columns)),
        right.select(named(right_key).alias(join_key), *right_cols),
        join_key,
        match_nulls=match_nulls,
    )
    if len({name.lower() for name in joined.columns}) < len(joined.columns):
        raise SchemaError(
            f"suffixes {suffixes} leave repeated column names: {joined.columns}"
        )
    return joined


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union `tables` by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_tables`, prepending a `label_col` that identifies each row's source table."""
    return union_tables(
        table.select(lit(label).alias(label_col), "*")
        for label, table in tables.items()
    )
