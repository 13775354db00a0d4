"""Sessionization: a user's consecutive plays share a session if they start at most `gap` apart.

To avoid a window over all of a user's plays, time is bucketed into slots of length `gap`. Plays in
one slot always share a session, so they are pre-aggregated into a single *span*. Each user has at
most one span per slot, regardless of play volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from playtally.functions.columns import all_not_null
from playtally.functions.times import time_slot_index
from playtally.operators.joins import skew_safe_join
from playtally.plays import deduplicate_plays

SESSION_GAP = timedelta(minutes=30)


def aggregate_play_spans(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the first and last listen time and the play count for each user and `slot`."""
    return (
        plays.filter(all_not_null("user_id", "listen_time"))
        .groupBy("user_id", time_slot_index("listen_time", gap).alias("slot"))
        .agg(
            F.min("listen_time").alias("session_start"),
            F.max("listen_time").alias("session_end"),
            count("*").alias("play_count"),
        )
    )


def _with_session_number(spans: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    latest_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = latest_end.isNull() | (
        col("session_start") - latest_end > lit(gap)
    )
    session_number = count_if("_opens").over(user_window).cast("int")
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_number", session_number)
        .drop("_opens")
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's spans, or existing sessions, that overlap or are at most `gap` apart."""
    return (
        _with_session_number(spans, gap)
        .groupBy("user_id", "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("play_count").alias("play_count"),
        )
        .drop("session_number")
    )


def sessionize(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group deduplicated plays into sessions, numbered from 1 per user, with times and tracks."""
    spans = aggregate_play_spans(plays.filter(all_not_null("track_id")), gap)
    session_numbers = _with_session_number(spans, gap).select(
        "user_id", "slot", "session_number"
    )
    plays_with_slot = deduplicate_plays(plays).withColumn(
        "slot", time_slot_index("listen_time", gap)
    )
    first_play = F.min(struct("first_time", "track_id"))
    last_play = F.max(struct("last_time", "track_id"))
    return (
        skew_safe_join(plays_with_slot, session_numbers, ["user_id", "slot"])
        .groupBy("user_id", "session_number", "track_id")
        .agg(
            F.min("listen_time").alias("first_time"),
            F.max("listen_time").alias("last_time"),
            count("*").alias("plays"),
        )
        .groupBy("user_id", "session_number")
        .agg(
            first_play["first_time"].alias("session_start"),
            last_play["last_time"].alias("session_end"),
            F.sum("plays").alias("play_count"),
            count("*").alias("distinct_tracks"),
            first_play["track_id"].alias("first_track"),
            last_play["track_id"].alias("last_track"),
        )
    )
