"""Batch job entry points for a dataset folder. Each writes new tables to the shared folder."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.kpis.measures import build_kpi_rows
from playtally.plans import files, incremental
from playtally.plans.recovery import WaitingRoom
from playtally.plays import split_deliveries
from playtally.schemas import SONGS_SCHEMA, USERS_SCHEMA
from playtally.sources.dataset import Dataset
from playtally.sources.dimensions import Dimensions
from playtally.sources.tables import scratch_table
from playtally.workspace import scratch_path


def export_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw play, song and user files, export the result as CSV and return the export."""
    dataset = Dataset(spark, data_dir)
    sources = map(dataset.raw_records, ("play_files", "song_files", "user_files"))
    return files.export_enriched(*sources, scratch_path(spark, "enriched_csv"))


def compact_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all play files into a table partitioned by listen date and summarize each date."""
    raw_plays = Dataset(spark, data_dir).raw_records("play_files")
    table = files.compact_plays(raw_plays, scratch_path(spark, "compact_plays"))
    return files.summarize_by_date(table.read())


def incremental_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 3, 17), date(2025, 3, 31)),
) -> DataFrame:
    """Compute KPIs per listen date incrementally, one delivery at a time."""
    dataset = Dataset(spark, data_dir)
    plays, songs, users = dataset.star
    kpis = incremental.DailyKpis(dataset.session, scratch_path(spark, "daily_kpis"))
    for delivery_id, delivery_df in split_deliveries(plays, cutoffs):
        kpis.apply(delivery_id, delivery_df, songs, users)
    return kpis.table.read()


def backfill_kpi_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPI history as if the job had run once per arrival date."""
    path = scratch_path(spark, "kpi_history")
    return incremental.backfill_runs(*Dataset(spark, data_dir).star, path).read()


def merge_play_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (date(2025, 3, 24),)
) -> DataFrame:
    """Build a deduplicated play history by merging one delivery at a time."""
    dataset = Dataset(spark, data_dir)
    history = incremental.PlayHistory(
        dataset.session, scratch_path(spark, "play_history")
    )
    for delivery_id, delivery_df in split_deliveries(dataset.plays, cutoffs):
        history.merge(delivery_id, delivery_df)
    return history.table.read().drop("listen_date")
