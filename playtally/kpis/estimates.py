"""Approximate aggregations for inputs where exact distinct counts are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    trunc,
    when,
)

from playtally.catalog.cleaning import track_genres
from playtally.functions.aggregates import (
    distinct_sketch,
    estimate_distinct,
    safe_divide,
)
from playtally.functions.columns import all_not_null
from playtally.functions.times import hour_start, week_start
from playtally.kpis.enrichment import count_joined_rows, count_track_plays
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import with_running_total
from playtally.plays import filter_timestamped_plays, with_listen_date
from playtally.schemas import PLAY_KEY

DURATION_PERCENTILES = (50, 90, 99)


def approx_hourly_kpis(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Estimate listeners, tracks and diversity per calendar hour, with exact joined row counts."""
    plays_with_users = skew_safe_join(
        filter_timestamped_plays(plays),
        count_by_keys(users, ["user_id"], "user_rows"),
        "user_id",
    )
    weighted_plays = skew_safe_join(
        plays_with_users, count_by_keys(songs, ["track_id"], "song_rows"), "track_id"
    )
    hourly_metrics = weighted_plays.groupBy(
        hour_start("listen_time").alias("hour_start")
    ).agg(
        F.sum(col("user_rows") * col("song_rows")).alias("play_count"),
        estimate_distinct("user_id").alias("unique_listeners"),
        estimate_distinct("track_id").alias("distinct_tracks"),
    )
    diversity = least(safe_divide("distinct_tracks", "play_count"), lit(1.0))
    return hourly_metrics.withColumn("track_diversity_index", diversity)


def build_daily_genre_sketches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of listeners (at most 17 KB) per genre and `listen_date`."""
    plays_with_date = with_listen_date(plays.filter(all_not_null(*PLAY_KEY)))
    return (
        skew_safe_join(plays_with_date, track_genres(songs), "track_id")
        .groupBy("track_genre", "listen_date")
        .agg(distinct_sketch("user_id").alias("sketch"))
    )


def genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each genre's listeners per day, week and month from `build_daily_genre_sketches`."""
    day = col("listen_date")
    period_starts = {"day": day, "week": week_start(day), "month": trunc(day, "month")}
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select(
            "track_genre", "sketch", explode(periods).alias("period", "period_start")
        )
        .groupBy("track_genre", "period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"))
    )


def find_heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every track with at least `min_share` of all plays, and none below half that share.

    Each task keeps a fixed-size frequent-items sketch, so plays are not shuffled. The estimation
    error is less than `min_share * total_plays / 4`.
    """
    threshold = 0.75 * min_share
    # A sketch with c counters has an error bound of 3.5 / c times the row count.
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("track_id"), lit(top_k), lit(num_counters)
    )
    return (
        plays.filter(all_not_null("track_id"))
        .agg(frequent_items.alias("frequent"), count("*").alias("total_plays"))
        .select(inline("frequent").alias("track_id", "play_estimate"), "total_plays")
        .filter(col("play_estimate") >= threshold * col("total_plays"))
    )


def duration_quantiles(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the median, 90th and 99th percentile of `duration_ms` over each genre's joined rows.

    Plays are first counted per duration. A cumulative sum over that histogram is cheaper than
    adding every joined row to a sketch, and gives exact nearest-rank percentiles.
    """
    valid_songs = songs.filter(all_not_null("track_genre", "duration_ms"))
    histogram = count_joined_rows(
        count_track_plays(plays, users), valid_songs, [], ["track_genre", "duration_ms"]
    ).withColumn("second", floor(col("duration_ms") / 1000))
    genre_totals = histogram.groupBy("track_genre").agg(
        F.sum("play_count").alias("genre_plays")
    )
    cumulative_counts = with_running_total(
        histogram,
        "plays_so_far",
        col("play_count"),
        ["track_genre"],
        "second",
        ["duration_ms"],
    )

    def build_percentile_expr(percentile: int) -> Column:
        reaches_percentile = (
            col("plays_so_far") * 100 >= col("genre_plays") * percentile
        )
        return F.min(when(reaches_percentile, col("duration_ms"))).alias(
            f"p{percentile}_ms"
        )

    return (
        skew_safe_join(cumulative_counts, genre_totals, "track_genre")
        .groupBy("track_genre")
        .agg(
            F.sum("play_count").alias("play_count"),
            *map(build_percentile_expr, DURATION_PERCENTILES),
        )
    )
