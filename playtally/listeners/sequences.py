"""Play sequence analysis: skip rates, track transitions and PageRank."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from playtally.catalog.cleaning import get_track_durations
from playtally.functions.aggregates import safe_divide
from playtally.functions.columns import all_not_null
from playtally.functions.times import microseconds, time_slot_index
from playtally.listeners.sessions import SESSION_GAP
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import top_per_group, with_row_index
from playtally.operators.pagerank import pagerank
from playtally.plays import deduplicate_plays
from playtally.schemas import PLAY_KEY

# Limits how much of one user's play history a single task has to sort.
_TIME_BUCKET_SIZE = timedelta(hours=3)


def with_next_play(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add `next_track_id` and `pause`, keeping only plays whose user plays again within `gap`.

    `plays` must be deduplicated; timestamp ties are broken by `track_id`. Each time bucket is
    sorted independently and also includes the plays that start up to `gap` after its end.
    """
    listen_time = col("listen_time")
    primary_bucket = time_slot_index(listen_time, _TIME_BUCKET_SIZE)
    buckets = sequence(
        time_slot_index(listen_time - lit(gap), _TIME_BUCKET_SIZE), primary_bucket
    )
    bucket_window = Window.partitionBy("user_id", "_stretch").orderBy(
        listen_time, "track_id"
    )
    return (
        plays.withColumn("_stretch", explode(buckets))
        .withColumns(
            {
                "next_track_id": lead("track_id").over(bucket_window),
                "pause": lead(listen_time).over(bucket_window) - listen_time,
            }
        )
        .filter((col("_stretch") == primary_bucket) & (col("pause") <= lit(gap)))
        .drop("_stretch")
    )


def compute_skip_rates(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each track's skip rate (plays under 50% complete) and mean completion ratio.

    A play counts only if its track duration is known and another play follows in the same session.
    """
    plays_with_duration = skew_safe_join(
        deduplicate_plays(plays), get_track_durations(songs), "track_id", "left"
    )
    completion_ratio = microseconds(col("pause")) / (col("duration_ms") * 1000.0)
    return (
        with_next_play(plays_with_duration)
        .filter(all_not_null("duration_ms"))
        .withColumn("heard", least(completion_ratio, lit(1.0)))
        .groupBy("track_id")
        .agg(
            count("*").alias("judged_plays"),
            count_if(col("heard") < 0.5).alias("skipped_plays"),
            safe_divide(count_if(col("heard") < 0.5), count("*")).alias("skip_rate"),
            avg("heard").alias("mean_heard"),
        )
    )


def count_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions from `track_id` to `next_track_id` within sessions."""
    transitions = with_next_play(deduplicate_plays(plays))
    return count_by_keys(transitions, ["track_id", "next_track_id"], "transition_count")


def top_next_tracks(plays: DataFrame, places: int = 3) -> DataFrame:
    """Return each track's `places` most frequent next tracks, with transition probabilities."""
    counts = count_transitions(plays)
    totals = counts.groupBy("track_id").agg(
        F.sum("transition_count").alias("departures")
    )
    top_transitions = top_per_group(
        counts, ["track_id"], [desc("transition_count"), "next_track_id"], places
    )
    probability = safe_divide("transition_count", "departures").alias("probability")
    return top_transitions.join(totals, "track_id").select(
        "track_id", "rank", "next_track_id", "transition_count", probability
    )


def compute_track_pagerank(plays: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each played track's PageRank `score` on the transition graph, without self-loops."""
    plays = plays.filter(all_not_null(*PLAY_KEY)).select(*PLAY_KEY)
    # Shuffle integer indices instead of track ids. Both sort the same way, preserving tie-breaks.
    tracks = with_row_index(plays.select("track_id").distinct(), ["track_id"], "node")
    indexed_plays = skew_safe_join(plays, tracks, "track_id").withColumn(
        "track_id", col("node")
    )
    edges = count_transitions(indexed_plays).filter(
        col("track_id") != col("next_track_id")
    )
    scores = pagerank(
        tracks.select("node"), edges.toDF("node", "target", "weight"), iterations
    )
    return scores.join(tracks, "node").select("track_id", "score")
