"""Helpers for column references, predicates and expression evaluation."""

import operator
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, transform


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return named(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Generate a temporary column name that doesn't collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(operator.and_, (named(name).isNotNull() for name in names))


def isin_integers(name: str, values: Collection[int]) -> Column:
    """Build an IN predicate for many integers, avoiding the JVM call per value made by `isin`."""
    in_list = ", ".join(map(str, sorted(values)))
    return expr(f"{name} IN ({in_list})") if values else lit(False)


def pushdown_barrier(**columns: Column) -> Column:
    """Project expensive `columns` so that downstream filters don't recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions into it. It
    cannot do that with generator output, so the columns are wrapped in a single-row generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it in an array function."""
    return transform(array(value), lambda x: body(x))[0]
