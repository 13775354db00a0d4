"""Cleaned views of the song table, where a track has one row per genre and rows may conflict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    grouping,
    lit,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from playtally.functions.aggregates import top_value
from playtally.functions.columns import all_not_null
from playtally.operators.joins import union_tables

# Default values for null names in the song table.
NAME_DEFAULTS = {
    "artists": "Unknown Artist",
    "album_name": "Unknown Album",
    "track_name": "Unknown Track",
}
CREDIT_SEPARATOR = ";"

LISTING_KEY = ("track_id", "track_genre")
LISTING_VALUE_COLUMNS = (
    "artists",
    "album_name",
    "track_name",
    "popularity",
    "duration_ms",
)


def fill_defaults(songs: DataFrame) -> DataFrame:
    """Fill null artist, album and track names with defaults. Empty strings are left unchanged."""
    return songs.fillna(NAME_DEFAULTS)


def split_artist_names(artists: Column | str) -> Column:
    """Split an artist credit into an array of distinct, trimmed, non-empty names."""
    names = transform(split(artists, CREDIT_SEPARATOR), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))


def explode_track_artists(songs: DataFrame) -> DataFrame:
    """Explode artist credits into distinct (`track_id`, `artist`) pairs across all listings."""
    return songs.select(
        "track_id", explode(split_artist_names("artists")).alias("artist")
    ).distinct()


def track_genres(songs: DataFrame) -> DataFrame:
    """Return distinct (`track_id`, `track_genre`) pairs where neither value is null."""
    return songs.filter(all_not_null(*LISTING_KEY)).select(*LISTING_KEY).distinct()


def get_track_durations(songs: DataFrame) -> DataFrame:
    """Return the maximum `duration_ms` per track, omitting tracks with no positive duration."""
    valid_songs = songs.filter(col("duration_ms") > 0)
    return valid_songs.groupBy("track_id").agg(
        F.max("duration_ms").alias("duration_ms")
    )


def consolidate_tracks(songs: DataFrame) -> DataFrame:
    """Deduplicate songs to one row per track so that joins with plays don't fan out.

    Each track gets the mode of each name column, the maximum of each numeric column and all of
    its genres.
    """
    grouping_columns = [*NAME_DEFAULTS, "track_genre"]
    max_aggs = [F.max(name).alias(name) for name in ("popularity", "duration_ms")]
    value_counts = (
        songs.filter(all_not_null("track_id"))
        .groupingSets(
            [["track_id", name] for name in grouping_columns],
            "track_id",
            *grouping_columns,
        )
        .agg(
            count("*").alias("votes"),
            grouping("track_genre").alias("on_name"),
            *max_aggs,
        )
    )
    tracks = value_counts.groupBy("track_id").agg(
        *(top_value(name, "votes").alias(name) for name in NAME_DEFAULTS),
        *max_aggs,
        sort_array(collect_list("track_genre")).alias("genres"),
        F.sum(when(col("on_name") == 0, col("votes"))).alias("listing_count"),
    )
    return fill_defaults(tracks)


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return listings added, removed or changed from `old` to `new`, keyed by track and genre.

    A listing is changed if its distinct `LISTING_VALUE_COLUMNS` rows differ between the catalogs.
    Row numbers and duplicate rows are ignored.
    """
    columns = [*LISTING_KEY, *LISTING_VALUE_COLUMNS]
    combined = union_tables(
        df.select(*columns, lit(is_new).alias("is_new"))
        for df, is_new in ((old, False), (new, True))
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    change_type = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    return (
        combined.filter(all_not_null("track_id"))
        .groupBy(*columns)
        .agg(
            count_if(~col("is_new")).alias("old_rows"),
            count_if("is_new").alias("new_rows"),
        )
        .groupBy(*LISTING_KEY)
        .agg(
            bool_or((old_rows == 0) | (new_rows == 0)).alias("differs"),
            F.sum(old_rows).alias("old_rows"),
            F.sum(new_rows).alias("new_rows"),
        )
        .filter("differs")
        .select(*LISTING_KEY, change_type.alias("change"), old_rows, new_rows)
    )
