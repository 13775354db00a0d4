"""Predict missing track genres from other tracks with the same listeners or artists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt

from playtally.catalog.cleaning import explode_track_artists, track_genres
from playtally.functions.aggregates import top_value
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.workspace import materialize

# Weight of a credited artist's vote relative to a listener's.
ARTIST_VOTE_WEIGHT = 3.0
# Smoothing term added to a genre's catalog share, so a misspelled genre can't win on rarity alone.
_RARITY_FLOOR = 0.01


def _compute_genre_votes(
    voter_tracks: DataFrame, voter_col: str, labels: DataFrame, target_tracks: DataFrame
) -> DataFrame:
    """Cast one `vote` per voter and target track, split by the voter's labeled genre shares."""
    genre_counts = count_by_keys(
        skew_safe_join(voter_tracks, labels, "track_id"),
        [voter_col, "track_genre"],
        "tracks",
    )
    vote = col("tracks") / F.sum("tracks").over(Window.partitionBy(voter_col))
    voter_targets = skew_safe_join(voter_tracks, target_tracks, "track_id", "left_semi")
    votes = skew_safe_join(
        voter_targets, genre_counts.withColumn("vote", vote), voter_col
    )
    return votes.select("track_id", "track_genre", "vote")


def predict_genres(
    plays: DataFrame, songs: DataFrame, hold_out: Column | None = None
) -> DataFrame:
    """Return the `predicted_genre` for each track that has no genre or is `held_out`.

    `hold_out` is a predicate on `track_id` that withholds genre labels from the model for
    evaluation. Votes for common genres are discounted, since nearly everyone plays them. Tracks
    with no votes fall back to the most common genre.
    """
    is_held_out = lit(False) if hold_out is None else hold_out
    labels = materialize(track_genres(songs).filter(~is_held_out))
    target_tracks = (
        songs.groupBy("track_id")
        .agg((count("track_genre") > 0).alias("held_out"))
        .filter(col("track_id").isNotNull() & (is_held_out | ~col("held_out")))
    )
    user_tracks = materialize(plays.select("user_id", "track_id").distinct())
    artist_votes = _compute_genre_votes(
        explode_track_artists(songs), "artist", labels, target_tracks
    )
    votes = union_tables(
        [
            _compute_genre_votes(user_tracks, "user_id", labels, target_tracks),
            artist_votes.withColumn("vote", col("vote") * ARTIST_VOTE_WEIGHT),
        ]
    )

    genre_sizes = count_by_keys(labels, ["track_genre"], "size")
    vote_totals = votes.groupBy("track_id", "track_genre").agg(
        F.sum("vote").alias("votes")
    )
    discounted_votes = col("votes") / sqrt(
        col("size") / max(labels.count(), 1) + _RARITY_FLOOR
    )
    # Cast to float so rounding errors from summation order don't decide ties.
    top_genre = top_value("track_genre", discounted_votes.cast("float")).alias("winner")
    predictions = (
        skew_safe_join(vote_totals, genre_sizes, "track_genre")
        .groupBy("track_id")
        .agg(top_genre)
    )
    fallback_genre = genre_sizes.agg(top_value("track_genre", "size")).scalar()
    return target_tracks.join(predictions, "track_id", "left").select(
        "track_id",
        "held_out",
        coalesce("winner", fallback_genre).alias("predicted_genre"),
    )
