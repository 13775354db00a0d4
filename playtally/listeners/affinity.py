"""Genre overlap and track similarity based on shared listeners."""

from pyspark.sql import DataFrame

from playtally.catalog.cleaning import track_genres
from playtally.functions.columns import all_not_null
from playtally.operators.joins import skew_safe_join
from playtally.operators.overlap import compute_category_overlap
from playtally.operators.similarity import find_similar_items
from playtally.plays import with_listen_date
from playtally.schemas import PLAY_KEY


def compute_genre_overlap(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the shared listener count and Jaccard similarity of each overlapping genre pair."""
    plays_with_genre = skew_safe_join(
        plays.filter(all_not_null("user_id")), track_genres(songs), "track_id"
    )
    overlap = compute_category_overlap(plays_with_genre, "user_id", "track_genre")
    return overlap.toDF("genre_a", "genre_b", "shared_listeners", "jaccard")


def find_similar_tracks(plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each track's `top_n` most similar tracks, requiring at least two shared baskets.

    A basket is the set of tracks one user played on one date.
    """
    plays_with_date = with_listen_date(plays.filter(all_not_null(*PLAY_KEY)))
    similar_tracks = find_similar_items(
        plays_with_date, ["user_id", "listen_date"], "track_id", top_n, min_shared=2
    )
    return similar_tracks.toDF(
        "track_id", "rank", "similar_track_id", "shared_baskets", "jaccard"
    )
