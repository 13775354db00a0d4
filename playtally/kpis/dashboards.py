"""Aggregate tables for dashboards and alerts, computed over joined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from playtally.functions.aggregates import safe_divide, total
from playtally.functions.columns import all_not_null
from playtally.kpis.enrichment import count_joined_rows, count_track_plays
from playtally.kpis.measures import aggregate_genre_listings
from playtally.operators.counting import count_distinct_cube, count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.plays import filter_timestamped_plays, with_hour, with_listen_date
from playtally.workspace import materialize

CUBE_DIMENSIONS = ("track_genre", "user_country", "age_band")
MAX_AGE = 119


def build_kpi_cube(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of exact KPIs by genre, country and ten-year age band, with subtotals.

    Null is a valid dimension value, so `level` is a bitmask of the rolled-up dimensions: 4 for
    genre, 2 for country and 1 for age band. Plays are pre-aggregated per track and per listener,
    and each level is rolled up from the one below.
    """
    age = col("user_age")
    age_band = (
        when(age.between(0, MAX_AGE), age - age % 10).cast("int").alias("age_band")
    )
    user_row_counts = count_by_keys(
        users, ["user_id", "user_country", age_band], "user_rows"
    )
    track_genre_stats = aggregate_genre_listings(songs)
    plays = plays.select("user_id", "track_id")

    track_counts = (
        skew_safe_join(plays, user_row_counts, "user_id")
        .groupBy("track_id", "user_country", "age_band")
        .agg(F.sum("user_rows").alias("plays"))
    )
    sum_columns = ["song_rows", "durations", "duration_sum"]
    weighted_stats = skew_safe_join(
        track_counts, track_genre_stats, "track_id"
    ).withColumns({name: col("plays") * col(name) for name in sum_columns})
    play_cube = count_distinct_cube(
        weighted_stats, CUBE_DIMENSIONS, "track_id", sum_columns
    )

    genres = track_genre_stats.select("track_id", "track_genre")
    user_genres = (
        skew_safe_join(plays, genres, "track_id")
        .select("user_id", "track_genre")
        .distinct()
    )
    listener_cube = count_distinct_cube(
        skew_safe_join(user_genres, user_row_counts, "user_id"),
        CUBE_DIMENSIONS,
        "user_id",
    )
    listener_cube = listener_cube.withColumnRenamed("keys", "unique_listeners")
    join_keys = ["level", *CUBE_DIMENSIONS]
    return skew_safe_join(play_cube, listener_cube, join_keys, match_nulls=True).select(
        *join_keys,
        col("song_rows").alias("play_count"),
        "unique_listeners",
        safe_divide("duration_sum", "durations").alias("average_track_duration"),
        safe_divide("keys", "song_rows").alias("track_diversity_index"),
    )


def build_genre_hour_matrix(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Count each genre's plays by hour of day and find its peak hour (the earliest if tied)."""
    track_counts = count_track_plays(
        with_hour(filter_timestamped_plays(plays)), users, ["hour"]
    )
    songs_with_genre = songs.filter(all_not_null("track_genre"))
    matrix = (
        count_joined_rows(track_counts, songs_with_genre, ["hour"], ["track_genre"])
        .groupBy("track_genre")
        .agg(
            array(
                *(
                    total(when(col("hour") == hour, col("play_count")))
                    for hour in range(24)
                )
            ).alias("plays_by_hour"),
            F.sum("play_count").alias("play_count"),
        )
    )
    peak_count = array_max("plays_by_hour")
    return matrix.select(
        "*",
        (array_position("plays_by_hour", peak_count) - 1)
        .cast("int")
        .alias("peak_hour"),
        safe_divide(peak_count, "play_count").alias("peak_share"),
    )


def detect_genre_volume_anomalies(
    plays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    *,
    lookback_days: int = 7,
    factor: int = 2,
    min_baseline: int = 5,
) -> DataFrame:
    """Flag dates when a genre's plays spiked or dropped by at least `factor` against its baseline.

    The baseline is the daily mean over the previous `lookback_days` and must reach `min_baseline`.
    Only dates with plays and a full lookback window are checked. A genre with no plays is a drop.
    """
    track_counts = count_track_plays(
        with_listen_date(filter_timestamped_plays(plays)), users, ["listen_date"]
    )
    songs_with_genre = songs.filter(all_not_null("track_genre"))
    daily_counts = materialize(
        count_joined_rows(
            track_counts, songs_with_genre, ["listen_date"], ["track_genre"]
        )
    )
    first_eligible_date = daily_counts.agg(
        date_add(F.min("listen_date"), lookback_days)
    ).scalar()
    eligible_dates = daily_counts.select("listen_date").filter(
        col("listen_date") >= first_eligible_date
    )

    # Explode each daily count onto the dates whose lookback window includes it. This also
    # creates rows for dates on which the genre had no plays.
    day_offset = col("age")
    play_count = col("play_count")
    lookback_total = col("plays_before")
    rolling_counts = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(
            "track_genre", date_add("listen_date", day_offset).alias("listen_date")
        )
        .agg(
            total(when(day_offset == 0, play_count)).alias("play_count"),
            total(when(day_offset > 0, play_count)).alias("plays_before"),
        )
    )
    alert = when(play_count * lookback_days >= lookback_total * factor, "spike").when(
        play_count * lookback_days * factor <= lookback_total, "drop"
    )
    return (
        skew_safe_join(rolling_counts, eligible_dates, "listen_date", "left_semi")
        .filter((lookback_total >= min_baseline * lookback_days) & alert.isNotNull())
        .select(
            "track_genre",
            "listen_date",
            "play_count",
            (lookback_total / lookback_days).alias("baseline"),
            alert.alias("alert"),
        )
    )
