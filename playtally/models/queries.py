"""Entry points that run the models on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.functions.times import timestamp_literal
from playtally.kpis.measures import genre_kpis
from playtally.models import (
    artificial,
    churn,
    forecast,
    genres,
    recommendations,
    segments,
)
from playtally.sources.dataset import Dataset

# Models train on plays before this date; the week starting on it is held out for evaluation.
CUTOFF = date(2025, 4, 7)


def recommend_tracks(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten tracks per listener that they had not played before the cutoff."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    training_plays = dataset.plays.filter(
        col("listen_time") < timestamp_literal(cutoff)
    )
    return recommendations.recommend(training_plays, dataset.songs)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by genre distribution."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return segments.segment_listeners(dataset.plays, dataset.songs)


def predict_listener_churn(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each listener's churn probability and actual outcome for the week from the cutoff."""
    return churn.predict_churn(Dataset(spark, data_dir).plays, cutoff)


def predict_track_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres for unlabeled tracks and a holdout set of tracks whose id ends in a digit."""
    dataset = Dataset(spark, data_dir)
    return genres.predict_genres(
        dataset.plays, dataset.songs, col("track_id").rlike(r"[0-9]\z")
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly plays per country for the week from the cutoff."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_plays(dataset.plays, dataset.users, cutoff)


def detect_artificial_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for automated listening and include the supporting metrics."""
    return artificial.score_accounts(*Dataset(spark, data_dir).star)


def organic_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre KPIs, excluding accounts flagged for automated listening."""
    plays, songs, users = Dataset(spark, data_dir).star
    return genre_kpis(
        plays, songs, artificial.filter_organic_users(plays, songs, users)
    )
