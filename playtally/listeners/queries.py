"""Listening behaviour reports over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.listeners import activity, affinity, concurrency, sequences, sessions
from playtally.sources.dataset import Dataset


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening volume, regularity and favourite genre."""
    return activity.build_listener_profiles(*Dataset(spark, data_dir).star)


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day, 28-day and first-time listener counts for each date."""
    return activity.count_active_listeners(Dataset(spark, data_dir).plays)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each weekly sign-up cohort that listens in each later week."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_cohort_retention(dataset.plays, dataset.users)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on gaps of more than 30 minutes."""
    return sessions.sessionize(Dataset(spark, data_dir).plays)


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's skip rate, inferred from the start time of the listener's next play."""
    dataset = Dataset(spark, data_dir)
    return sequences.compute_skip_rates(dataset.plays, dataset.songs)


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tracks most often played immediately after each track."""
    return sequences.top_next_tracks(Dataset(spark, data_dir).plays)


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each track's popularity using PageRank over the track transition graph."""
    return sequences.compute_track_pagerank(Dataset(spark, data_dir).plays)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays per hour."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return concurrency.compute_peak_concurrency(dataset.plays, dataset.songs)


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared listeners for each pair of genres."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return affinity.compute_genre_overlap(dataset.plays, dataset.songs)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ten most similar tracks by same-listener, same-day co-occurrence."""
    return affinity.find_similar_tracks(Dataset(spark, data_dir).plays)
