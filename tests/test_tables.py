import itertools
import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from playtally.schemas import (
    DATE,
    LONG,
    SONGS_SCHEMA,
    STRING,
    USERS_SCHEMA,
    build_schema,
)
from playtally.sources.commits import IncompleteCommitError
from playtally.sources.dimensions import Dimensions
from playtally.sources.paths import StoragePath
from playtally.sources.tables import DatePartitionedTable, ParquetTable
from tests.support import SimulatedCrash, assert_rows, rows_of, stopping, table

NOTES_SCHEMA = build_schema(n=LONG, note=STRING)
DATED_SCHEMA = build_schema(day=DATE, n=LONG)
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
EDGE_CASE_TRACKS = [
    (1, text, *[None] * 6) for text in ("tA ", "T\\", "a\nb", "É", "e", "%")
]


def increment(rows):
    return rows.withColumn("n", col("n") + 1)


WRITE_OPERATIONS = {
    "append": (False, lambda t, rows, name: t.append(rows, name), [1, 1, 1]),
    "update": (False, lambda t, rows, name: t.update(increment, name), [3]),
    "dated append": (True, lambda t, rows, name: t.append(rows, name), [1, 1, 1]),
    "dated update": (
        True,
        lambda t, rows, name: t.update(t.dates, increment, name),
        [3],
    ),
}


@pytest.mark.parametrize("kind", WRITE_OPERATIONS)
def test_write_is_applied_exactly_once_after_crash_at_any_file_move(
    spark, tmp_path, kind
):
    is_partitioned, write, expected = WRITE_OPERATIONS[kind]
    rows = table(spark, DATED_SCHEMA, [(MONDAY, 1), (TUESDAY, 1)])
    original_move = StoragePath.move_to
    for crash_index in itertools.count():
        path, call_counter = str(tmp_path / str(crash_index)), itertools.count()
        target = (
            DatePartitionedTable(spark, path, DATED_SCHEMA, "day")
            if is_partitioned
            else ParquetTable(spark, path)
        )
        target.replace(rows)

        def move_or_crash(source, destination):
            if next(call_counter) == crash_index:
                raise SimulatedCrash
            original_move(source, destination)

        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(StoragePath, "move_to", move_or_crash)
            write(target, rows, "first")
            break
        with suppress(IncompleteCommitError):
            assert_rows(target.read(), rows_of(rows))
        for name in ("second", "first", "second"):
            write(target, rows, name)
        assert_rows(target.read(), itertools.product([MONDAY, TUESDAY], expected))
    assert crash_index >= (2 if "append" in kind else 4)


def test_dimension_readiness_check_raises_on_incomplete_commit(spark, tmp_path):
    songs = ParquetTable(spark, str(tmp_path / "songs"), NOTES_SCHEMA)
    songs.replace(table(spark, NOTES_SCHEMA, [(1, "old")]))
    with stopping(StoragePath, "touch"):
        songs.replace(table(spark, NOTES_SCHEMA, [(2, "new")]))
    with pytest.raises(IncompleteCommitError):
        Dimensions(songs, songs).are_ready()
    songs.create(NOTES_SCHEMA)
    assert_rows(songs.read(), [(2, "new")])


def test_retention_expires_old_versions_but_keeps_preexisting_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "t"))
    target = ParquetTable(spark, str(tmp_path / "t"), keep_versions=1)
    for version in range(1, 5):
        target.replace(spark.range(version, version + 1))
    assert_rows(spark.read.parquet(str(tmp_path / "t")), [(4,)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/_history/t/replaced/*/table"), [(0,), (3,)]
    )


def test_replace_dates_overwrites_only_specified_partitions(spark, tmp_path):
    target = DatePartitionedTable(spark, str(tmp_path / "t"), DATED_SCHEMA, "day")
    assert_rows(target.read(), [])
    target.replace(
        table(
            spark, DATED_SCHEMA, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)]
        )
    )
    target.replace_dates(
        table(spark, DATED_SCHEMA, [(MONDAY, 10)]), [str(MONDAY), str(TUESDAY)]
    )
    assert_rows(target.read(), [(MONDAY, 10), (WEDNESDAY, 3), (None, 4)])
    assert_rows(target.read([str(WEDNESDAY), "2030-01-01"]), [(WEDNESDAY, 3)])


def test_similar_load_names_do_not_collide(spark, tmp_path):
    target = DatePartitionedTable(spark, str(tmp_path), DATED_SCHEMA, "day")
    for index, name in enumerate(("1", "01", "a/b", "1")):
        target.append(table(spark, DATED_SCHEMA, [(MONDAY, index)]), name)
    assert_rows(target.read([str(MONDAY)]), [(MONDAY, index) for index in range(3)])
