"""Queries that run each streaming job over all available plays in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.dataset import Dataset
from playtally.streaming.base import PlayStreamJob, read_play_stream
from playtally.streaming.kpis import CalendarHourKpis, RunningGenreKpis, TrendingTracks
from playtally.streaming.plays import DistinctPlays, EnrichedPlays, ListeningSessions
from playtally.workspace import scratch_path


def _run_until_caught_up(
    job_cls: type[PlayStreamJob], dataset: Dataset, *job_args: object
) -> DataFrame:
    # Use a glob so the path can match either a single file or a directory.
    plays = read_play_stream(dataset.session, dataset.path("{plays}"))
    return job_cls(
        dataset.session, scratch_path(dataset.spark, job_cls.__name__), *job_args
    ).catch_up(plays)


def stream_enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming plays with cleaned song metadata and the user's country."""
    dataset = Dataset(spark, data_dir)
    return _run_until_caught_up(EnrichedPlays, dataset, dataset.dimensions)


def stream_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running genre KPIs over all plays processed so far."""
    dataset = Dataset(spark, data_dir)
    return _run_until_caught_up(RunningGenreKpis, dataset, dataset.dimensions)


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per calendar hour, updating them for late-arriving plays."""
    dataset = Dataset(spark, data_dir)
    return _run_until_caught_up(CalendarHourKpis, dataset, dataset.dimensions)


def stream_deduplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming plays, no matter how often or how late they are redelivered."""
    return _run_until_caught_up(DistinctPlays, Dataset(spark, data_dir))


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build listening sessions, extending and merging them as plays arrive."""
    return _run_until_caught_up(ListeningSessions, Dataset(spark, data_dir))


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played tracks per 24-hour window, sliding every six hours."""
    return _run_until_caught_up(TrendingTracks, Dataset(spark, data_dir))
