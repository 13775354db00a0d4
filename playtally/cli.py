"""The command line: `python -m playtally <command>`."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from playtally.plans import files, loads
from playtally.plans.audit import audited_run
from playtally.plans.erasure import erase_withdrawn_accounts
from playtally.plans.kpi_run import KpiJob, run_from_exports
from playtally.plans.recovery import WaitingRoom
from playtally.quality.csv_profiles import profile_records
from playtally.session import build_session
from playtally.sources.csv_files import read_folder
from playtally.sources.dimensions import Dimensions
from playtally.sources.inbox import Inbox, Run
from playtally.sources.jdbc import JdbcTable
from playtally.sources.tables import ParquetTable, Table
from playtally.sources.transfers import FAILED
from playtally.streaming.ingest import start_ingest, start_kpi_runs
from playtally.workspace import discarding_steps

DATABASE_PREFIX = "db:"
QUERY_PACKAGES = (
    "kpis",
    "quality",
    "sources",
    "plans",
    "catalog",
    "listeners",
    "streaming",
    "models",
    "feeds",
)

_TABLE_HELP = (
    "A table is a Parquet folder, or db:<connection>/<table> for a table in a database. "
    'The connections file maps each connection to its JDBC options: {"main": {"url": ...}}.'
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's `queries` module, by name."""
    modules = [
        importlib.import_module(f"playtally.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _table(
    spark: SparkSession, args: argparse.Namespace, name: str, key: str | None = None
) -> Table:
    if not name.startswith(DATABASE_PREFIX):
        return ParquetTable(spark, name)
    if args.connections is None:
        raise SystemExit(f"{name} needs --connections")
    connection, _, table = name.removeprefix(DATABASE_PREFIX).partition("/")
    options = json.loads(args.connections.read_text(encoding="utf-8"))[connection]
    return JdbcTable(spark, options.pop("url"), table, options, key)


def _print_run_status(run: Run | None) -> None:
    print(f"finished run {run.id}" if run else "nothing to do")


def _write_or_show(
    spark: SparkSession, args: argparse.Namespace, result: DataFrame, rows: int
) -> None:
    if args.output:
        _table(spark, args, args.output).replace(result)
    else:
        result.show(rows, truncate=40)


def _build_dimensions(spark: SparkSession, args: argparse.Namespace) -> Dimensions:
    songs = _table(spark, args, args.songs, "track_id")
    return Dimensions(songs, _table(spark, args, args.users, "user_id"))


def _build_kpi_job(spark: SparkSession, args: argparse.Namespace) -> KpiJob:
    return KpiJob(
        Inbox(spark, args.inbox, args.archive),
        _build_dimensions(spark, args),
        _table(spark, args, args.kpis),
        _table(spark, args, args.rejects),
        args.number_runs,
        args.duration_unit,
    )


def _build_pending_play_store(
    spark: SparkSession, args: argparse.Namespace
) -> WaitingRoom:
    tables = (
        _table(spark, args, name) for name in (args.plays, args.waiting, args.released)
    )
    return WaitingRoom(_build_dimensions(spark, args), *tables)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a dataset folder, and show its first rows or store them all."""
    _write_or_show(
        spark, args, discover_queries()[args.name](spark, args.data), rows=20
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a folder of CSV files: types, missing and distinct values, repeated records."""
    profile = profile_records(read_folder(spark, args.source))
    _write_or_show(spark, args, profile.orderBy("column_name"), rows=200)


def _load_songs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the song table by a folder of CSV files."""
    targets = _table(spark, args, args.table), _table(spark, args, args.rejects)
    print(
        json.dumps(asdict(loads.load_songs(read_folder(spark, args.source), *targets)))
    )


def _load_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the user table by a folder of CSV files."""
    targets = _table(spark, args, args.table), _table(spark, args, args.rejects)
    print(
        json.dumps(asdict(loads.load_users(read_folder(spark, args.source), *targets)))
    )


def _upsert_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of CSV files into the user table."""
    targets = _table(spark, args, args.table, "user_id"), _table(
        spark, args, args.rejects
    )
    loads.upsert_users(read_folder(spark, args.source), *targets)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the play files directly in a folder to the inbox."""
    report = files.land_files(spark, args.source, args.inbox)
    report.groupBy("outcome").count().show()
    failures = report.filter(col("outcome") == FAILED)
    if not failures.isEmpty():
        failures.show(truncate=False)
        raise SystemExit(1)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a folder of play files into a Parquet table by listening date."""
    files.compact_plays(read_folder(spark, args.source), args.table)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join folders of play, song and user files, and export the result as CSV."""
    sources = (
        read_folder(spark, folder) for folder in (args.plays, args.songs, args.users)
    )
    files.export_enriched(*sources, args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the KPIs of the inbox's files to the KPI table, and archive the files."""
    job = _build_kpi_job(spark, args)
    if args.every is None:
        _print_run_status(job.run())
    elif stream := start_kpi_runs(job, every=args.every):
        stream.awaitTermination()


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load songs and users, land the play files and run the KPI job, all in one warehouse."""
    tables = {
        name: _table(spark, args, given, key)
        for name, key in (("songs", "track_id"), ("users", "user_id"), ("kpis", None))
        if (given := getattr(args, f"{name}_table"))
    }
    _print_run_status(
        run_from_exports(
            spark, args.songs, args.users, args.plays, args.warehouse, tables
        )
    )


def _audited_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load songs and users, run the KPI job, and account for the rows of every stage."""
    rejects = (
        _table(spark, args, f"{args.rejects}_{name}") for name in ("songs", "users")
    )
    audit = audited_run(
        args.song_files, args.user_files, _build_kpi_job(spark, args), *rejects
    )
    _write_or_show(spark, args, audit, rows=8)


def _admit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Accept a table of delivered plays, holding back those with an unknown track or account."""
    _build_pending_play_store(spark, args).admit(
        args.delivery, _table(spark, args, args.source).snapshot()
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Accept the held plays whose track and account have been loaded since."""
    _build_pending_play_store(spark, args).retry()


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase for good the accounts that an export no longer lists, from tables and play files."""
    tables = ParquetTable(spark, args.users), ParquetTable(spark, args.plays)
    receipt = erase_withdrawn_accounts(
        read_folder(spark, args.export), *tables, args.play_files
    )
    _write_or_show(spark, args, receipt.orderBy(desc("erased_accounts")), rows=20)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the inbox's play files into a table, and archive them."""
    targets = _table(spark, args, args.table), _table(spark, args, args.rejects)
    inbox = Inbox(spark, args.inbox, args.archive)
    start_ingest(inbox, *targets, every=args.every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("playtally", epilog=_TABLE_HELP)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--connections", type=Path, help="JSON file of database connections"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(action: Callable, *required: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for option in required:
            options.add_argument(f"--{option}", required=True)
        return options

    query = command(_query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    profile = command(_profile, "source")
    command(_load_songs, "source", "table", "rejects")
    command(_load_users, "source", "table", "rejects")
    command(_upsert_users, "source", "table", "rejects")
    command(_land, "source", "inbox")
    command(_compact, "source", "table")
    command(_export, "plays", "songs", "users", "output")
    run_all = command(_run_all, "songs", "users", "plays", "warehouse")
    for name in ("songs", "users", "kpis"):
        run_all.add_argument(
            f"--{name}-table", help=f"table to use instead of <warehouse>/{name}"
        )
    of_a_run = "inbox", "archive", "songs", "users", "kpis", "rejects"
    run = command(_run, *of_a_run)
    audited = command(_audited_run, "song-files", "user-files", *of_a_run)
    for job in (run, audited):
        job.add_argument(
            "--number-runs", action="store_true", help="store run_number as well"
        )
        job.add_argument("--duration-unit", choices=["ms", "s"], default="ms")
    command(
        _admit, "source", "delivery", "songs", "users", "plays", "waiting", "released"
    )
    command(_release, "songs", "users", "plays", "waiting", "released")
    erase = command(_erase, "export", "users", "plays")
    erase.add_argument(
        "--play-files", nargs="+", required=True, help="inbox and archive folders"
    )
    for report in (query, profile, audited, erase):
        report.add_argument("--output", help="table to replace by the result")
    for watcher in (run, command(_ingest, "inbox", "archive", "table", "rejects")):
        watcher.add_argument(
            "--every", help='keep watching, at an interval such as "5 minutes"'
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30} {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    with discarding_steps():
        args.action(build_session(args.master), args)
