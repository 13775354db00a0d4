"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

at = datetime.fromisoformat


def arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    data = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in data.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-15)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that `result` has the expected rows, including duplicates, in any order."""
    actual_rows = sorted(rows_of(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        result.schema.simpleString() == schema
    ), f"{result.schema.simpleString()} != {schema}"
    assert_rows(result, rows_of(expected))


def write_files(directory: Path, bodies: Mapping[str, str | bytes]) -> str:
    for key, body in bodies.items():
        (directory / key).parent.mkdir(parents=True, exist_ok=True)
        (directory / key).write_bytes(
            body if isinstance(body, bytes) else body.encode()
        )
    return str(directory)


def visible_files(directory: Path) -> list[str]:
    keys = (
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    )
    return sorted(
        str(key) for key in keys if not any(part[0] in "._" for part in key.parts)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(target: object, method: str, *, before: bool = False) -> Iterator[None]:
    """Inject a crash after (or `before`) the first call to `method`; expect the block to raise."""
    original = getattr(target, method)

    def crash(*args, **kwargs):
        if not before:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(target, method, crash)
        yield


def final_plan(result: DataFrame) -> str:
    """Execute `result` and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
