"""Join plays to the song and user dimensions, at row level or as pre-aggregated counts.

Neither dimension has a unique key. A play matching m song rows and n user rows fans out to m times
n *joined rows*, and a play with an unknown track or user is dropped. KPIs are defined over joined
rows but computed from counts, so the full fan-out is only built when explicitly requested.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playtally.functions.columns import all_not_null
from playtally.operators.counting import preaggregate_duplicates, count_by_keys
from playtally.operators.joins import join_tables, skew_safe_join
from playtally.operators.ordering import ascending, page, with_row_index
from playtally.workspace import materialize


def enrich(
    plays: DataFrame, songs: DataFrame, users: DataFrame, *, match_nulls: bool = False
) -> DataFrame:
    """Join plays to songs and users, returning song, play and user columns in that order.

    Extra columns pass through, and conflicting names get `_x` and `_y` suffixes. `match_nulls`
    makes the joins null-safe, as in pandas. `plays` may be a streaming DataFrame.
    """
    # Song rows are the widest, so join them last to avoid shuffling their columns once per play.
    plays_with_users = join_tables(plays, users, "user_id", match_nulls=match_nulls)
    return join_tables(songs, plays_with_users, "track_id", match_nulls=match_nulls)


def semi_join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of `df` whose `join_key` exists in `dimension`, without fan-out."""
    return skew_safe_join(
        df, dimension.select(join_key).distinct(), join_key, "left_semi"
    )


def preview_joined_rows(
    plays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    detail_columns: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` joined rows by time, user, track and song/user `detail_columns`.

    Every matched play produces at least one row, so only the first `limit` of them are joined.
    """
    sort_columns = ["listen_time", "user_id", "track_id"]
    matched_plays = semi_join_dimension(
        semi_join_dimension(plays.select(*sort_columns), users, "user_id"),
        songs,
        "track_id",
    )
    joined = enrich(
        matched_plays.orderBy(*ascending(sort_columns)).limit(limit), songs, users
    )
    return page(
        joined.select(*sort_columns, *detail_columns),
        [*sort_columns, *detail_columns],
        1,
        limit,
    )


def indexed(dimension: DataFrame, key: str) -> DataFrame:
    """Add a row `index` to a dimension, ordered by `key` and then by the remaining columns."""
    return with_row_index(
        dimension, [key, *(name for name in dimension.columns if name != key)]
    )


def _weight_plays_in_partitions(
    plays: DataFrame, user_row_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    plays = plays.where(all_not_null("user_id"))
    user_weights = skew_safe_join(
        plays.select("user_id").distinct(), user_row_counts, "user_id", "left"
    )
    weight_overrides = materialize(
        user_weights.fillna({"user_rows": 0}).where("user_rows != 1")
    )
    weighted_plays = (
        skew_safe_join(plays, weight_overrides, "user_id", "left")
        .fillna({"user_rows": 1})
        .drop("user_id")
    )
    partial_counts = preaggregate_duplicates(
        weighted_plays.where("user_rows > 0").sortWithinPartitions("track_id", *by)
    )
    return partial_counts.withColumn(
        "user_rows", expr("user_rows * copies")
    ).repartition("track_id")


def count_track_plays(
    plays: DataFrame,
    users: DataFrame,
    by: Sequence[str] = (),
    *,
    in_place: bool = False
) -> DataFrame:
    """Count `plays` per `by` and track, weighting each play by its number of matching user rows.

    With `in_place`, a first pass materializes the listeners without exactly one user row, and only
    those are joined. As long as they fit in a broadcast, plays are pre-aggregated within their
    partitions and only the partial counts are shuffled by track.
    """
    user_row_counts = count_by_keys(users, ["user_id"], "user_rows")
    plays = plays.select(*by, "user_id", "track_id")
    if in_place:
        weighted_plays = _weight_plays_in_partitions(plays, user_row_counts, by)
    else:
        weighted_plays = skew_safe_join(plays, user_row_counts, "user_id")
    return weighted_plays.groupBy(*by, "track_id").agg(
        F.sum("user_rows").alias("plays")
    )


def count_joined_rows(
    track_counts: DataFrame,
    songs: DataFrame,
    by: Sequence[str],
    song_columns: Sequence[str],
) -> DataFrame:
    """Count joined rows per `by` and `song_columns` as `play_count`, from `count_track_plays`."""
    song_row_counts = count_by_keys(songs, ["track_id", *song_columns], "song_rows")
    return (
        skew_safe_join(track_counts, song_row_counts, "track_id")
        .groupBy(*by, *song_columns)
        .agg(F.sum(col("plays") * col("song_rows")).alias("play_count"))
    )
