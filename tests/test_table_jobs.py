import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playtally.plans import erasure, files, incremental
from playtally.plans.recovery import WaitingRoom
from playtally.quality import checks
from playtally.schemas import PLAY_KEY, PLAYS_SCHEMA, SchemaError
from playtally.sources.csv_files import split_files
from playtally.sources.dataset import Dataset
from playtally.sources.dimensions import Dimensions
from playtally.sources.paths import StoragePath
from playtally.sources.tables import ParquetTable
from playtally.statements import load_statement
from tests.awkward_data import ROWS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    stopping,
    table,
    visible_files,
    write_files,
)


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.fixture
def targets(spark, tmp_path):
    return [ParquetTable(spark, str(tmp_path / name)) for name in ("kept", "set_aside")]


def make_user_export(spark, body):
    return split_files(table(spark, "object_key string, body string", [("u", body)]))


@pytest.mark.parametrize("moment", ["update", "append"])
def test_pending_plays_are_recovered_exactly_once_after_crash(spark, tmp_path, moment):
    names = "songs", "users", "plays", "waiting", "released"
    songs, users, *tables = (
        ParquetTable(spark, str(tmp_path / name)) for name in names
    )
    router = WaitingRoom(Dimensions(songs, users), *tables)
    songs.replace(table(spark, "track_id string", [("old",)]))
    users.replace(table(spark, "user_id long", [(1,), (1,)]))
    keys = [(1, "old"), (1, "new"), (1, "new"), (2, "old"), (2, "new"), (None, "old")]
    router.admit(
        "a",
        table(
            spark, PLAYS_SCHEMA, [(*key, None, "f", at("2025-03-03")) for key in keys]
        ),
    )
    songs.replace(table(spark, "track_id string", [("new",)]))
    with stopping(ParquetTable, moment):
        router.retry()
    router.retry()
    assert_rows(router.plays.read().select("user_id", "track_id"), keys[:3])
    assert_rows(router.waiting.read().select("user_id", "track_id"), keys[3:5])
    assert_rows(
        router.held_plays().select("missing_before", "missing_after", "recovered"),
        [
            *[("track", None, True)] * 2,
            ("user", "both", False),
            ("both", "user", False),
        ],
    )


def test_erasure_purges_all_copies_and_recovers_from_crash(spark, tmp_path, targets):
    users, plays = targets
    for _ in range(2):
        users.replace(table(spark, "user_id long", [(1,), (7,), (None,)]))
        plays.replace(
            table(spark, "user_id long, source_file string", [(7, "f"), (8, "f")])
        )
    retained_csv = 'track_id,user_id\n"x\ny",1\nt,guest\n'
    contents = {
        "a.csv": retained_csv + 't,"7.0",surplus\n',
        "clean.csv": "user_id\r\n1\r\n",
        "none.csv": "",
    }
    contents["archive/_b.gz"] = gzip.compress(b"user_id\n7\n007\n")
    job_args = (
        make_user_export(spark, "user_id\n1"),
        users,
        plays,
        [write_files(tmp_path / "inbox", contents)],
    )
    with stopping(erasure, "scrub_parquet"):
        erasure.erase_withdrawn_accounts(*job_args)
    report = erasure.erase_withdrawn_accounts(*job_args)
    assert_rows(
        report.filter("erased_accounts > 0"),
        [("users", None, 3, 2, 1), ("plays", "f", 2, 1, 1)],
    )
    stored = {key: (tmp_path / "inbox" / key).read_bytes() for key in contents}
    assert gzip.decompress(stored.pop("archive/_b.gz")) == b"user_id\n"
    assert stored == {
        "a.csv": retained_csv.encode(),
        "clean.csv": b"user_id\r\n1\r\n",
        "none.csv": b"",
    }
    user_ids_per_file = [
        pq.read_table(file)["user_id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert set(sum(user_ids_per_file, [])) == {1, 8, None}
    assert erasure.find_withdrawn_accounts(
        users.read(), make_user_export(spark, "user_id\nNA")
    ).isEmpty()


def test_repeated_compaction_leaves_one_file_per_date(tmp_path, data, awkward):
    for _ in range(2):
        compacted = files.compact_plays(
            split_files(data.play_files.repartition(4)), str(tmp_path)
        )
    summary = files.summarize_by_date(compacted.read())
    assert_matches_sql(summary, load_statement("compact_play_files"), awkward)
    assert len(visible_files(tmp_path)) == summary.count()


def test_repeated_backfill_overwrites_only_affected_dates(tmp_path, data, awkward):
    plays, songs, users = data.star
    for batch in (plays, plays.filter("to_date(landed_at) < '2025-03-17'")):
        history = incremental.backfill_runs(batch, songs, users, str(tmp_path))
    assert_matches_sql(history.read(), load_statement("backfill_kpi_runs"), awkward)


def test_history_merge_is_unaffected_by_ordering_replays_and_crashes(
    spark, tmp_path, awkward
):
    history = incremental.PlayHistory(spark, str(tmp_path))
    batches = {
        name: table(spark, PLAYS_SCHEMA, ROWS["plays"][n::3])
        for n, name in enumerate("abc")
    }
    history.merge("c", batches["c"])
    with stopping(StoragePath, "touch"):
        history.merge("a", batches["a"])
    for name in "bac":
        history.merge(name, batches[name])
    merged = history.table.read().drop("listen_date")
    assert_matches_sql(merged, load_statement("merge_play_history"), awkward)
    incomplete = [row for row in ROWS["plays"] if None in row[: len(PLAY_KEY)]]
    assert_rows(history.incomplete.read(), incomplete)


def test_union_of_clean_and_quarantined_plays_equals_input(data, targets):
    checks.quarantine_plays(*data.star, *targets)
    clean, quarantine = (target.read() for target in targets)
    assert_rows(clean.union(quarantine.drop("reason")), ROWS["plays"])


def test_validation_reports_missing_columns_and_type_mismatches(data):
    plays, songs, users = data.star
    with pytest.raises(SchemaError, match="songs has no column track_genre"):
        checks.validate(plays, songs.drop("track_genre"), users)
    with pytest.raises(SchemaError, match="in users, user_id is string, not bigint"):
        checks.validate(plays, songs, users.withColumn("user_id", lit("1")))
