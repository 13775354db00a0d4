"""Play metrics by artist, album and genre.

Every play row is counted, even if its user is unknown. Duplicate song rows don't affect results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    sha2,
    to_json,
    unhex,
    when,
)

from playtally.catalog.cleaning import fill_defaults, track_genres
from playtally.functions.aggregates import (
    safe_divide,
    top_value,
    total,
    to_wide_decimal,
)
from playtally.functions.columns import all_not_null
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join


def compute_artist_kpis(plays: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Compute play, listener and track metrics for each artist with at least one play.

    `track_artists` holds distinct track-artist pairs, as returned by `explode_track_artists`.
    """
    play_stats = (
        skew_safe_join(
            track_artists, count_by_keys(plays, ["track_id"], "plays"), "track_id"
        )
        .groupBy("artist")
        .agg(
            F.sum("plays").alias("play_count"),
            count("*").alias("played_tracks"),
            top_value("track_id", "plays").alias("top_track"),
        )
    )
    listener_counts = (
        skew_safe_join(plays, track_artists, "track_id")
        .groupBy("artist")
        .agg(count_distinct("user_id").alias("unique_listeners"))
    )
    return play_stats.join(listener_counts, "artist").select(
        "artist", "play_count", "unique_listeners", "played_tracks", "top_track"
    )


def compute_album_kpis(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count each album's plays, unique listeners and listeners who played every track.

    Albums are keyed by `artists` and `album_name`, with nulls replaced by defaults.
    """
    # Names can be very long, so shuffle a hash of them with the plays instead.
    album_hash = unhex(sha2(to_json(array("artists", "album_name")), 256))
    tracks = (
        fill_defaults(songs.filter(all_not_null("track_id")))
        .select("artists", "album_name", "track_id")
        .distinct()
        .withColumn("album", album_hash)
    )
    albums = count_by_keys(tracks, ["album", "artists", "album_name"], "track_count")
    user_track_plays = count_by_keys(plays, ["user_id", "track_id"], "plays")
    listener_histogram = (
        skew_safe_join(user_track_plays, tracks.select("track_id", "album"), "track_id")
        .groupBy("album", "user_id")
        .agg(F.sum("plays").alias("plays"), count("*").alias("tracks_heard"))
        .groupBy("album", "tracks_heard")
        .agg(F.sum("plays").alias("plays"), count("user_id").alias("listeners"))
    )
    played_all_tracks = col("tracks_heard") == col("track_count")
    return (
        albums.join(listener_histogram, "album", "left")
        .groupBy(*albums.columns)
        .agg(
            total("plays").alias("play_count"),
            total("listeners").alias("unique_listeners"),
            total(when(played_all_tracks, col("listeners"))).alias(
                "complete_listeners"
            ),
        )
        .drop("album")
    )


def compute_catalog_coverage(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each genre's track count, unplayed track count and Gini coefficient of plays.

    The coefficient is computed from a histogram of play counts. A genre with n plays has at most
    about sqrt(2n) distinct counts, so individual tracks are never sorted or compared pairwise.
    """
    track_plays = count_by_keys(plays, ["track_id"], "plays")
    genre_track_plays = skew_safe_join(
        track_genres(songs), track_plays, "track_id", "left"
    )
    histogram = count_by_keys(
        genre_track_plays.fillna(0), ["track_genre", "plays"], "tracks"
    )
    plays_per_track = col("plays")
    num_tracks = col("tracks")
    genre_window = Window.partitionBy("track_genre")
    cumulative_tracks = F.sum(num_tracks).over(genre_window.orderBy(plays_per_track))
    # A track's count is added once per less-played track and subtracted once per more-played track.
    rank_weight = (cumulative_tracks - num_tracks) - (
        F.sum(num_tracks).over(genre_window) - cumulative_tracks
    )
    play_count = F.sum(plays_per_track * num_tracks)
    pairwise_diff_sum = F.sum(
        to_wide_decimal(plays_per_track * num_tracks) * col("lead")
    )
    return (
        histogram.withColumn("lead", rank_weight)
        .groupBy("track_genre")
        .agg(
            F.sum(num_tracks).alias("track_count"),
            total(when(plays_per_track == 0, num_tracks)).alias("unplayed_tracks"),
            play_count.alias("play_count"),
            safe_divide(
                pairwise_diff_sum, to_wide_decimal(play_count) * F.sum(num_tracks)
            ).alias("gini"),
        )
    )
