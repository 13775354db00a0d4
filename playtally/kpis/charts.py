"""Track and artist rankings. Ranks are unique; ties are broken by the lowest value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, struct

from playtally.catalog.cleaning import fill_defaults
from playtally.functions.aggregates import safe_divide
from playtally.functions.columns import all_not_null
from playtally.functions.times import hour_start, week_start
from playtally.kpis.enrichment import count_joined_rows, count_track_plays
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import top_per_group
from playtally.plays import deduplicate_plays, filter_timestamped_plays, with_countries
from playtally.workspace import materialize


def top_tracks_per_genre(
    plays: DataFrame, songs: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each genre's `top_n` most played tracks and their share of its joined rows."""
    songs_with_genre = songs.filter(all_not_null("track_genre"))
    counts = count_joined_rows(
        count_track_plays(plays, users), songs_with_genre, ["track_id"], ["track_genre"]
    )
    genre_totals = counts.groupBy("track_genre").agg(
        F.sum("play_count").alias("genre_plays")
    )
    top_tracks = top_per_group(
        counts, ["track_genre"], [desc("play_count"), "track_id"], top_n
    )
    share = safe_divide("play_count", "genre_plays").alias("genre_share")
    return top_tracks.join(genre_totals, "track_genre").select(
        "track_genre", "rank", "track_id", "play_count", share
    )


def top_artists_per_hour(
    plays: DataFrame, songs: DataFrame, users: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` `artists` values per calendar hour; the default name is also ranked."""
    plays_with_hour = filter_timestamped_plays(plays).withColumn(
        "hour_start", hour_start("listen_time")
    )
    track_counts = count_track_plays(plays_with_hour, users, ["hour_start"])
    artist_counts = count_joined_rows(
        track_counts, fill_defaults(songs), ["hour_start"], ["artists"]
    )
    top_artists = top_per_group(
        artist_counts, ["hour_start"], [desc("play_count"), "artists"], top_n
    )
    return top_artists.select("hour_start", "rank", "artists", "play_count")


def weekly_country_charts(
    plays: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's weekly top tracks by deduplicated plays, with the prior week's rank.

    The previous rank may be far outside the top N. To avoid ranking every track per country and
    week, it is computed by counting the tracks that ranked at or above each chart entry.
    """
    chart_keys = ["user_country", "week_start"]
    plays_with_week = deduplicate_plays(plays).withColumn(
        "week_start", week_start("listen_time")
    )
    plays_with_country = with_countries(plays_with_week, users)
    counts = materialize(
        count_by_keys(plays_with_country, [*chart_keys, "track_id"], "play_count")
    )
    top_tracks = top_per_group(
        counts, chart_keys, [desc("play_count"), "track_id"], top_n
    )

    previous_week = counts.select(
        "user_country",
        date_add("week_start", 7).alias("week_start"),
        "track_id",
        struct((-col("play_count")).alias("order"), "track_id").alias("standing"),
    )
    chart_entries = materialize(
        skew_safe_join(top_tracks, previous_week, [*chart_keys, "track_id"], "left")
    )
    previous_sort_keys = previous_week.select(
        *chart_keys, col("standing").alias("rival")
    )
    previous_ranks = (
        skew_safe_join(previous_sort_keys, chart_entries, chart_keys)
        .filter(col("rival") <= col("standing"))
        .groupBy(*chart_keys, "rank")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return chart_entries.join(previous_ranks, [*chart_keys, "rank"], "left").select(
        *chart_keys, "rank", "track_id", "play_count", "previous_rank"
    )
