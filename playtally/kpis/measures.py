"""Compute the four genre KPIs, the three hourly KPIs and the combined KPI table.

All measures are defined over joined rows (see `enrichment`) and ignore nulls. Strings are compared
exactly and ties are broken by the lowest value, so results do not depend on row order. `by` lists
additional play columns to group by, such as a date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit

from playtally.functions.aggregates import (
    safe_divide,
    top_value,
    total,
    to_wide_decimal,
)
from playtally.functions.columns import all_not_null
from playtally.kpis.enrichment import semi_join_dimension, count_track_plays
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.plays import filter_timestamped_plays, with_hour
from playtally.schemas import KPI_SCHEMA, PLAY_KEY
from playtally.workspace import materialize

_MILLISECONDS_PER = {"ms": 1, "s": 1000}


def aggregate_genre_listings(songs: DataFrame) -> DataFrame:
    """Aggregate songs by track and genre into the counts and sums that one play contributes."""
    return songs.groupBy("track_id", "track_genre").agg(
        count("*").alias("song_rows"),
        count("id" if "id" in songs.columns else "*").alias("listens"),
        count("duration_ms").alias("durations"),
        F.sum(to_wide_decimal("duration_ms")).alias("duration_sum"),
        F.sum(to_wide_decimal("popularity")).alias("popularity_sum"),
    )


def _aggregate_genre_metrics(
    track_counts: DataFrame, songs: DataFrame, by: Sequence[str]
) -> DataFrame:
    track_genre_stats = aggregate_genre_listings(
        songs.filter(all_not_null("track_genre"))
    )
    play_count = col("plays")
    avg_duration = safe_divide(
        F.sum(play_count * col("duration_sum")), F.sum(play_count * col("durations"))
    )
    return (
        skew_safe_join(track_counts, track_genre_stats, "track_id")
        .groupBy(*by, "track_genre")
        .agg(
            F.sum(play_count * col("listens")).alias("listen_count"),
            avg_duration.alias("average_track_duration"),
            total(play_count * col("popularity_sum")).alias("popularity_index"),
            top_value("track_id", play_count * col("song_rows")).alias(
                "most_popular_track"
            ),
        )
    )


def genre_kpis_from_counts(
    track_counts: DataFrame, songs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `genre_kpis` from `count_track_plays` output (one row per `by` and track)."""
    kpis = _aggregate_genre_metrics(track_counts, songs, by)
    return kpis.withColumn("popularity_index", col("popularity_index").cast("long"))


def genre_kpis(
    plays: DataFrame, songs: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute KPIs for each non-null genre that has plays.

    - `listen_count`: joined rows with a non-null song `id`, or all of them if the column is absent.
    - `average_track_duration`: the mean `duration_ms`, weighted by plays.
    - `popularity_index`: the sum of `popularity`, or 0 if all values are null.
    - `most_popular_track`: the most played `track_id`, regardless of its `popularity`.
    """
    return genre_kpis_from_counts(count_track_plays(plays, users, by), songs, by)


def compute_deduplicated_genre_kpis(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute `genre_kpis` on deduplicated inputs, so each play counts once per genre.

    Conflicting song rows for a track and genre resolve to the maximum duration and popularity.
    """
    deduplicated_songs = songs.groupBy("track_id", "track_genre").agg(
        F.max("duration_ms").alias("duration_ms"),
        F.max("popularity").alias("popularity"),
    )
    deduplicated_users = users.select("user_id").distinct()
    return genre_kpis(
        plays.select(*PLAY_KEY).distinct(), deduplicated_songs, deduplicated_users
    )


def get_matched_listeners(
    plays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    by: Sequence[str],
    played: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct combinations of `by` and `user_id` in the joined rows.

    If given, `played` must hold every `track_id` played by known users. IDs missing from `songs`
    are materialized and anti-joined instead, which avoids shuffling plays if they can be broadcast.
    """
    if played is None:
        matched_plays = semi_join_dimension(plays, songs, "track_id")
    else:
        played_ids, catalog_ids = (
            df.select("track_id").distinct() for df in (played, songs)
        )
        unmatched_ids = materialize(
            played_ids.join(catalog_ids, "track_id", "left_anti")
        )
        matched_plays = skew_safe_join(
            plays.filter(all_not_null("track_id")),
            unmatched_ids,
            "track_id",
            "left_anti",
        )
    return semi_join_dimension(
        matched_plays.select(*by, "user_id").distinct(), users, "user_id"
    )


def period_kpis_from_counts(
    track_counts: DataFrame, listeners: DataFrame, songs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the hourly KPI measures at any time grain `by`, omitting periods with no listeners.

    Takes the output of `count_track_plays` and `get_matched_listeners`.
    """
    # Grouping sets let a single join cover both grains: per track and artist, and per track.
    song_row_counts = songs.groupingSets(
        [["track_id", "artists"], ["track_id"]], "track_id", "artists"
    ).agg(count("*").alias("song_rows"), grouping("artists").alias("whole_track"))
    joined_row_count = col("plays") * col("song_rows")
    artist_counts = (
        skew_safe_join(track_counts, song_row_counts, "track_id")
        .groupBy(*by, "artists")
        .agg(
            F.sum(joined_row_count).alias("credited_rows"),
            F.sum(joined_row_count * col("whole_track")).alias("joined_rows"),
            F.sum("whole_track").alias("tracks"),
        )
    )
    listener_counts = listeners.groupBy(*by).agg(count("*").alias("listeners"))
    return (
        union_tables([artist_counts, listener_counts])
        .groupBy(*by)
        .agg(
            F.sum("listeners").alias("unique_listeners"),
            top_value("artists", "credited_rows").alias("top_artists"),
            safe_divide(F.sum("tracks"), F.sum("joined_rows")).alias(
                "track_diversity_index"
            ),
        )
        .filter(col("unique_listeners") > 0)
    )


def hourly_kpis(
    plays: DataFrame, songs: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute KPIs for each `hour` of day that has joined rows, aggregated across dates.

    - `unique_listeners`: the exact number of distinct users.
    - `top_artists`: the most played `artists` value; multi-artist values are not split.
    - `track_diversity_index`: distinct tracks divided by joined rows.
    """
    plays = with_hour(filter_timestamped_plays(plays))
    group_keys = [*by, "hour"]
    listeners = get_matched_listeners(plays, songs, users, group_keys)
    return period_kpis_from_counts(
        count_track_plays(plays, users, group_keys), listeners, songs, group_keys
    )


def build_kpi_rows(
    plays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    by: Sequence[str] = (),
    *,
    duration_unit: str = "ms",
) -> DataFrame:
    """Combine genre and hourly KPIs in the ten-column KPI schema, distinguished by `kpi_type`.

    Existing consumers of the table expect milliseconds in `avg_track_duration_sec`, despite its
    name; `duration_unit="s"` stores seconds. Plays with no timestamp count toward genre KPIs only.
    """
    if duration_unit not in _MILLISECONDS_PER:
        raise ValueError(f"duration_unit must be one of {sorted(_MILLISECONDS_PER)}")
    plays = with_hour(plays)
    group_keys = [*by, "hour"]
    # Both KPI types derive from the same counts, so Spark computes and shuffles them once.
    hourly_counts = partitioned_counts = count_track_plays(
        plays, users, group_keys, in_place=bool(by)
    )
    if by:
        # Per-date counts have nearly as many rows as plays. Sorting by track improves compression.
        hourly_counts = materialize(
            hourly_counts.sortWithinPartitions("track_id", *group_keys)
        )
        partitioned_counts = hourly_counts.repartition("track_id")
    track_counts = partitioned_counts.groupBy(*by, "track_id").agg(
        F.sum("plays").alias("plays")
    )
    avg_duration = col("average_track_duration") / _MILLISECONDS_PER[duration_unit]
    genre_metrics = _aggregate_genre_metrics(track_counts, songs, by).withColumns(
        {"avg_track_duration_sec": avg_duration, "kpi_type": lit("genre")}
    )
    listeners = get_matched_listeners(
        filter_timestamped_plays(plays),
        songs,
        users,
        group_keys,
        hourly_counts if by else None,
    )
    hourly_metrics = period_kpis_from_counts(
        hourly_counts, listeners, songs, group_keys
    ).withColumns({"stream_hour": col("hour"), "kpi_type": lit("hourly")})
    output_columns = [col(field.name).cast(field.dataType) for field in KPI_SCHEMA]
    return union_tables([genre_metrics, hourly_metrics]).select(*by, *output_columns)
