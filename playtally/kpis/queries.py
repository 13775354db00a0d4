"""Entry points for running join, KPI and chart queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.kpis import charts, dashboards, estimates, measures
from playtally.kpis.enrichment import enrich, indexed, preview_joined_rows
from playtally.operators.joins import join_tables
from playtally.operators.ordering import page
from playtally.operators.sampling import physical_row_id, sample_per_group
from playtally.plays import filter_timestamped_plays, with_listen_date
from playtally.schemas import PLAYS_SCHEMA
from playtally.sources.dataset import Dataset
from playtally.sources.tables import scratch_table

PLAY_ORDER = ("user_id", "listen_time", "track_id", "source_file", "landed_at")
PREVIEW_DETAILS = ("track_genre", "artists", "track_name", "user_country")


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich plays with all columns of their matching song and user rows."""
    dataset = Dataset(spark, data_dir)
    return enrich(
        dataset.stored("plays"), dataset.stored("songs"), dataset.stored("users")
    )


def enrich_plays_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich plays, including the source row index of the song (`index_x`) and user (`index_y`)."""
    plays, songs, users = Dataset(spark, data_dir).star
    return enrich(plays, indexed(songs, "track_id"), indexed(users, "user_id")).select(
        "index_x",
        "track_id",
        "track_genre",
        "user_id",
        "listen_time",
        "index_y",
        "user_country",
    )


def join_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to songs, without requiring a matching user."""
    dataset = Dataset(spark, data_dir)
    return join_tables(dataset.songs, dataset.plays, "track_id")


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to users, without requiring a matching song."""
    dataset = Dataset(spark, data_dir)
    return join_tables(dataset.plays, dataset.users, "user_id")


def join_named_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join users to plays on `user_id = listener_id`, keeping both join keys."""
    dataset = Dataset(spark, data_dir)
    plays = dataset.plays.select(
        col("user_id").alias("listener_id"), "track_id", "listen_time"
    )
    return join_tables(dataset.users, plays, "user_id", "listener_id")


def join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich plays using null-safe joins, for comparison with pandas results."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return enrich(*dataset.star, match_nulls=True).select(
        "id",
        "track_id",
        "track_genre",
        "user_id",
        "listen_time",
        "user_name",
        "user_country",
    )


def preview_enriched_plays(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the earliest joined rows for spot-checking the join."""
    preview = preview_joined_rows(*Dataset(spark, data_dir).star, PREVIEW_DETAILS, size)
    return preview.withColumn("position", col("position").cast("int"))


def ordered_page(
    spark: SparkSession, data_dir: str, number: int = 3, size: int = 1000
) -> DataFrame:
    """Return one page of plays, ordered by user and timestamp."""
    return page(Dataset(spark, data_dir).plays, PLAY_ORDER, number, size)


def sample_plays_per_day(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return a reproducible random sample of plays, stratified by day, with sampling weights."""
    plays_with_date = with_listen_date(
        filter_timestamped_plays(Dataset(spark, data_dir).plays)
    )
    sampled_plays = sample_per_group(
        plays_with_date, "listen_date", size, physical_row_id()
    )
    return sampled_plays.select("listen_date", *PLAYS_SCHEMA.names, "weight")


def genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listen count, mean duration, popularity index and most played track per genre."""
    return measures.genre_kpis(*Dataset(spark, data_dir).star).orderBy("track_genre")


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unique listeners, top artist and track diversity per hour of day."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return measures.hourly_kpis(*dataset.star).orderBy("hour")


def kpi_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a run over all plays would append to the KPI table, without writing them."""
    return measures.build_kpi_rows(*Dataset(spark, data_dir, joined_by_track=True).star)


def daily_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre KPIs per `listen_date`."""
    plays, songs, users = Dataset(spark, data_dir).star
    return measures.genre_kpis(
        with_listen_date(filter_timestamped_plays(plays)), songs, users, ["listen_date"]
    )


def deduplicated_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre KPIs after deduplicating plays and dimension rows."""
    return measures.compute_deduplicated_genre_kpis(*Dataset(spark, data_dir).star)


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks per genre and their share of the genre's plays."""
    return charts.top_tracks_per_genre(*Dataset(spark, data_dir).star)


def top_artists_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per calendar hour."""
    return charts.top_artists_per_hour(*Dataset(spark, data_dir).star)


def weekly_country_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's weekly top ten tracks, with their ranks in the previous week."""
    dataset = Dataset(spark, data_dir)
    return charts.weekly_country_charts(dataset.plays, dataset.users)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listening KPIs by genre, country and age band, with all subtotals."""
    return dashboards.build_kpi_cube(*Dataset(spark, data_dir).star)


def genre_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by genre and hour of day for a heat map."""
    return dashboards.build_genre_hour_matrix(*Dataset(spark, data_dir).star)


def genre_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates when a genre's plays doubled or halved against its trailing seven-day mean."""
    return dashboards.detect_genre_volume_anomalies(*Dataset(spark, data_dir).star)


def approx_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique listeners and track diversity per calendar hour."""
    return estimates.approx_hourly_kpis(*Dataset(spark, data_dir).star)


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily listener sketches per genre and estimate daily, weekly and monthly reach."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    sketch_table = scratch_table(spark, "genre_sketches")
    sketch_table.replace(
        estimates.build_daily_genre_sketches(dataset.plays, dataset.songs)
    )
    return estimates.genre_reach(sketch_table.read())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.2% of all plays, with estimated counts."""
    return estimates.find_heavy_hitter_tracks(Dataset(spark, data_dir).plays)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of played track duration per genre."""
    return estimates.duration_quantiles(*Dataset(spark, data_dir).star)
