"""Tests for the CLI. The input files, including the malformed record, are synthetic."""

import json
import uuid

import pytest

from playtally.cli import main
from tests.support import assert_rows, visible_files, write_files


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands `~` to a temp directory with three small CSV sources."""
    sources = {
        "songs/s.csv": "id,track_id,duration_ms,track_genre\n1,tA,3000,pop\n",
        "users/u.csv": "user_id\n1\n",
        "plays/p.csv": "user_id,track_id,listen_time\n1,tA,\n1,tA,junk\n",
    }
    write_files(tmp_path, sources)

    def run(command_line):
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run


def test_lists_and_runs_queries(spark, tmp_path, command, awkward):
    assert "stream_trending_tracks" in command("list")
    assert "most_popular_track" in command(f"query genre_kpis --data {awkward}")
    command(f"query inputs_ready --data {awkward} --output ~/out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_daily_pipeline_with_jdbc_tables(spark, tmp_path, command):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    (tmp_path / "db.json").write_text(json.dumps({"main": {"url": url}}))
    for name in ("songs", "users"):
        target_args = f"--table db:main/{name} --rejects ~/bad_{name}"
        report = command(
            f"--connections ~/db.json load-{name} --source ~/{name} {target_args}"
        )
        assert json.loads(report)["rows"] == 1
    command("land --source ~/plays --inbox ~/inbox")
    run_args = (
        "--connections ~/db.json run --inbox ~/inbox --archive ~/archive --songs db:main/songs "
        "--users db:main/users --kpis db:main/kpis --rejects ~/bad_plays --duration-unit s"
    )
    assert "finished run" in command(run_args)
    assert "nothing to do" in command(run_args)
    assert_rows(
        spark.read.jdbc(url, "kpis"), [("pop", 1, 3.0, 0.0, "tA", *[None] * 4, "genre")]
    )


def test_run_all_and_audited_run_with_jdbc_tables(spark, tmp_path, command):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    (tmp_path / "db.json").write_text(json.dumps({"main": {"url": url}}))
    command(
        "--connections ~/db.json run-all --plays ~/plays --songs ~/songs --users ~/users "
        "--warehouse ~/warehouse --songs-table db:main/songs --kpis-table db:main/kpis"
    )
    command(
        "--connections ~/db.json audited-run --song-files ~/songs --user-files ~/users "
        "--inbox ~/plays --archive ~/archive --songs db:main/songs --users db:main/users "
        "--kpis db:main/kpis --rejects ~/bad --output ~/audit"
    )
    assert spark.read.jdbc(url, "kpis").count() == 2
    single_row_stages = (
        "load_songs",
        "load_users",
        "join_songs",
        "join_users",
        "archive",
    )
    other_stage_rows = [("read_plays", 2, 1, None), ("load_genre_kpis", 1, 1, 1)]
    other_stage_rows.append(("load_hourly_kpis", 0, 0, 0))
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert_rows(
        audit_df,
        [*((stage, 1, 1, None) for stage in single_row_stages), *other_stage_rows],
    )


def test_file_based_commands(spark, tmp_path, command):
    command("compact --source ~/plays --table ~/compact")
    command("upsert-users --source ~/users --table ~/accounts --rejects ~/bad_accounts")
    assert "listen_time" in command("profile --source ~/plays")
    command("export --plays ~/plays --songs ~/songs --users ~/users --output ~/export")
    command(
        "run-all --plays ~/plays --songs ~/songs --users ~/users --warehouse ~/warehouse"
    )
    command(
        "ingest --inbox ~/plays --archive ~/archive --table ~/ingested --rejects ~/bad"
    )
    for name in ("compact", "accounts", "warehouse/kpis", "ingested", "bad"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 1
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 1
    assert visible_files(tmp_path / "plays") == []
