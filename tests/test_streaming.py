import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from playtally.schemas import PLAYS_SCHEMA
from playtally.sources.dataset import Dataset
from playtally.sources.tables import ParquetTable
from playtally.statements import load_statement
from playtally.streaming import queries
from playtally.streaming.base import PlayStreamJob, read_play_stream
from playtally.streaming.kpis import CalendarHourKpis, RunningGenreKpis, TrendingTracks
from playtally.streaming.plays import DistinctPlays, EnrichedPlays, ListeningSessions
from tests.awkward_data import ROWS
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    rows_of,
    stopping,
    table,
)

DIMENSION_JOIN_JOBS = (EnrichedPlays, RunningGenreKpis, CalendarHourKpis)
JOBS = {
    "cleaned_enriched_plays": (EnrichedPlays, queries.stream_enrich_plays),
    "genre_kpis": (RunningGenreKpis, queries.stream_genre_kpis),
    "calendar_hour_kpis": (CalendarHourKpis, queries.stream_hourly_kpis),
    "deduplicated_plays": (DistinctPlays, queries.stream_deduplicate_plays),
    "session_spans": (ListeningSessions, queries.stream_listening_sessions),
    "trending_tracks": (TrendingTracks, queries.stream_trending_tracks),
}


def write_play_file(input_dir, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(PLAYS_SCHEMA, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_streaming_query_matches_reference_sql(spark, data_dir, name):
    _, query = JOBS[name]
    assert_matches_sql(query(spark, data_dir), load_statement(name), data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_ordering_batching_restarts_and_compaction(
    spark, tmp_path, awkward, monkeypatch, name
):
    monkeypatch.setattr(PlayStreamJob, "MOST_WRITES", 2)
    job_class = JOBS[name][0]
    data = Dataset(spark, awkward)
    input_dir = tmp_path / "arrivals"

    def run_job():
        dimensions = [data.dimensions] if job_class in DIMENSION_JOIN_JOBS else []
        job = job_class(spark, str(tmp_path / "job"), *dimensions)
        return job.catch_up(read_play_stream(spark, str(input_dir), files_per_batch=1))

    rows = random.Random(1).sample(ROWS["plays"], len(ROWS["plays"]))
    write_play_file(input_dir, rows[:300])
    run_job()
    write_play_file(input_dir, rows[300:-4])
    with stopping(job_class, "process"):
        run_job()
    write_play_file(input_dir, rows[-4:])
    run_job()
    assert_matches_sql(run_job(), load_statement(name), awkward)


@pytest.mark.parametrize("kind", DIMENSION_JOIN_JOBS)
def test_stream_does_not_start_when_a_dimension_is_empty(
    spark, tmp_path, awkward, kind
):
    data = Dataset(spark, awkward)
    empty_users = ParquetTable(spark, str(tmp_path / "users"))
    write_play_file(tmp_path / "arrivals", ROWS["plays"])
    job = kind(
        spark, str(tmp_path / "job"), replace(data.dimensions, users=empty_users)
    )
    assert job.start(read_play_stream(spark, str(tmp_path / "arrivals"))) is None
    assert not (tmp_path / "job").exists()


def test_late_play_merges_sessions_across_midnight(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path / "job"))

    def ingest_plays(*times):
        rows = [
            (1, "t", at(f"2025-03-{time}"), "f", at("2025-04-01")) for time in times
        ]
        write_play_file(tmp_path / "arrivals", rows)
        return job.catch_up(read_play_stream(spark, str(tmp_path / "arrivals")))

    full_day_times = [
        f"04 {hour:02}:{minute}" for hour in range(24) for minute in (20, 50)
    ]
    assert (
        ingest_plays("01 12:00", "03 23:20", *full_day_times, "05 00:20").count() == 3
    )
    unaffected_files = sorted((tmp_path / "job/result/end_date=2025-03-01").iterdir())
    assert_rows(
        ingest_plays("03 23:50"),
        [
            (1, at("2025-03-01 12:00"), at("2025-03-01 12:00"), 1),
            (1, at("2025-03-03 23:20"), at("2025-03-05 00:20"), 51),
        ],
    )
    assert (
        sorted((tmp_path / "job/result/end_date=2025-03-01").iterdir())
        == unaffected_files
    )


def prepare_batch(spark, job, *plays):
    rows = [
        (user, "tA", at(f"2025-03-03 {time}"), "f", at("2025-04-01"))
        for user, time in plays
    ]
    return job.prepare(table(spark, PLAYS_SCHEMA, rows))


def test_late_play_is_scanned_once_and_recomputes_only_affected_hour(
    spark, tmp_path, awkward, monkeypatch
):
    job = CalendarHourKpis(spark, str(tmp_path), Dataset(spark, awkward).dimensions)
    job.process(prepare_batch(spark, job, (3, "09:10"), (3, "10:10"), (3, "11:10")), 0)
    scan_count = spark.sparkContext.accumulator(0)
    recomputed_hours = set()
    compute_kpis = job._kpis

    def kpis_spy(summaries, songs):
        recomputed_hours.update(rows_of(summaries.select(F.hour("hour_start"))))
        return compute_kpis(summaries, songs)

    monkeypatch.setattr(job, "_kpis", kpis_spy)
    instrumented_id = udf(lambda user: scan_count.add(1) or user, "long")("user_id")
    job.process(
        prepare_batch(spark, job, (4, "10:20")).withColumn("user_id", instrumented_id),
        1,
    )
    assert (scan_count.value, recomputed_hours) == (1, {(10,)})
    listeners = job.result().select(F.hour("hour_start"), "unique_listeners")
    assert_rows(listeners, [(9, 1), (10, 2), (11, 1)])


def test_late_play_writes_only_affected_session(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    plays = [(user, time) for user in range(50) for time in ("08:00", "12:00")]
    job.process(prepare_batch(spark, job, *plays), 0)
    files_before = set(tmp_path.glob("result/*/*.parquet"))
    job.process(prepare_batch(spark, job, (7, "12:30")), 1)
    (new_file,) = files_before ^ set(tmp_path.glob("result/*/*.parquet"))
    changes = pq.read_table(new_file, columns=["user_id", "play_count", "sign"])
    assert_rows(changes, [(7, 1, -1), (7, 2, 1)])
    assert job.result().count() == 100
