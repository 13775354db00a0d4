"""Data quality checks for rows that joining plays, songs and users would drop or duplicate."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    struct,
    when,
)

from playtally.functions.aggregates import safe_divide, total
from playtally.functions.columns import all_not_null, named
from playtally.operators.counting import count_by_keys, build_summary_rows
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.schemas import PLAYS_SCHEMA, SONGS_SCHEMA, USERS_SCHEMA, require_schema
from playtally.sources.tables import Table
from playtally.workspace import discarding_steps, materialize


def check_readiness(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each input's row count and readiness. A run is ready when no input is empty."""
    row_counts = union_tables(
        df.agg(count("*").alias(name)) for name, df in inputs.items()
    )
    all_ready = array_min(array(*map(total, inputs))) > 0
    return build_summary_rows(
        row_counts,
        (
            {
                "input_name": name,
                "item_count": total(name),
                "ready": total(name) > 0,
                "run_ready": all_ready,
            }
            for name in inputs
        ),
    )


def _build_check_results(counts: DataFrame, **failure_counts: Column) -> DataFrame:
    """Sum the per-group `rows` and failure counts into one result row per check."""
    return build_summary_rows(
        counts,
        (
            {
                "check_name": name,
                "failed_rows": total(failed),
                "total_rows": total("rows"),
            }
            for name, failed in failure_counts.items()
        ),
    )


def _count_plays_by_key(
    plays: DataFrame, songs: DataFrame, users: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count plays per `user_id` and per `track_id` in one pass; `by_user` identifies the grouping.

    `unknown` flags non-null keys missing from their dimension table. `extra_aggs` are also
    computed for each group.
    """
    keys = ["user_id", "track_id"]
    play_counts = plays.groupingSets([[key] for key in keys], *keys).agg(
        (grouping("user_id") == 0).alias("by_user"),
        count("*").alias("plays"),
        *extra_aggs,
    )
    known_keys = count_by_keys(
        union_tables([users.select("user_id"), songs.select("track_id")]), keys, "known"
    )
    is_unknown = isnull("known") & (all_not_null("user_id") | all_not_null("track_id"))
    return skew_safe_join(
        play_counts, known_keys, keys, "left", match_nulls=True
    ).withColumn("unknown", is_unknown)


def validate(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Count null, unknown and duplicate keys and invalid values, returning one row per check.

    Raises SchemaError if a declared column is missing or has the wrong type.
    """
    require_schema(plays, PLAYS_SCHEMA, "plays")
    require_schema(songs, SONGS_SCHEMA, "songs")
    require_schema(users, USERS_SCHEMA, "users")
    row_count = col("rows")

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count)

    def check_keys(table_name: str, dimension: DataFrame, key: str) -> DataFrame:
        failure_counts = {
            f"{table_name}_null_key": row_count_if(isnull(key)),
            f"{table_name}_repeated_key": when(all_not_null(key), row_count - 1),
        }
        return _build_check_results(
            count_by_keys(dimension, [key], "rows"), **failure_counts
        )

    # Each play appears in both grouping sets, so only the user groups count toward the total.
    by_user = col("by_user")
    play_counts = _count_plays_by_key(
        plays,
        songs,
        users,
        count_if(isnull("listen_time")).alias("untimed"),
        count_if(col("listen_time") > col("landed_at")).alias("early"),
    ).withColumn("rows", when(by_user, col("plays")))

    def play_count_if(condition: Column) -> Column:
        return when(condition, col("plays"))

    check_results = [
        _build_check_results(
            play_counts,
            plays_null_user=play_count_if(by_user & isnull("user_id")),
            plays_null_track=play_count_if(~by_user & isnull("track_id")),
            plays_null_time=when(by_user, col("untimed")),
            plays_future_time=when(by_user, col("early")),
            plays_unknown_user=play_count_if(by_user & col("unknown")),
            plays_unknown_track=play_count_if(~by_user & col("unknown")),
        ),
        _build_check_results(
            songs.withColumn("rows", lit(1)),
            songs_null_genre=row_count_if(isnull("track_genre")),
            songs_bad_duration=row_count_if(col("duration_ms") <= 0),
        ),
        check_keys("songs", songs, "track_id"),
        check_keys("users", users, "user_id"),
    ]
    return union_tables(check_results).withColumn("passed", col("failed_rows") == 0)


def with_unknown_keys(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Add `unknown_track` and `unknown_user`: true if the ID has no dimension row, otherwise null.

    The unknown keys are computed first. There are usually few enough to join back without
    shuffling the wide plays table.
    """
    unknown_keys = (
        _count_plays_by_key(plays, songs, users)
        .filter("unknown")
        .select("user_id", "track_id")
    )
    unknown_keys = materialize(unknown_keys)
    for key, flag_name in (("track_id", "unknown_track"), ("user_id", "unknown_user")):
        plays = skew_safe_join(
            plays, unknown_keys.select(key, lit(True).alias(flag_name)), key, "left"
        )
    return plays


def with_rejection_reason(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Add the first `reason` a play would be excluded from any KPI, or null if it is valid."""
    flagged_plays = with_unknown_keys(plays, songs, users)
    reason = (
        when(isnull("track_id"), "null_track")
        .when(col("unknown_track"), "unknown_track")
        .when(isnull("user_id"), "null_user")
        .when(col("unknown_user"), "unknown_user")
        .when(isnull("listen_time"), "null_time")
    )
    return flagged_plays.select(*map(named, plays.columns), reason.alias("reason"))


@discarding_steps()
def quarantine_plays(
    plays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    clean_table: Table,
    quarantine_table: Table,
) -> None:
    """Write valid plays to `clean_table` and the rest, with a `reason`, to `quarantine_table`."""
    flagged_plays = with_rejection_reason(plays, songs, users)
    clean_table.replace(flagged_plays.filter(isnull("reason")).drop("reason"))
    quarantine_table.replace(flagged_plays.filter(all_not_null("reason")))


def reconcile_join(
    plays: DataFrame, songs: DataFrame, users: DataFrame, group_col: str
) -> DataFrame:
    """Report plays dropped at each join, matched plays and join fan-out per `group_col`."""
    track_counts = (
        skew_safe_join(
            plays, count_by_keys(users, ["user_id"], "user_rows"), "user_id", "left"
        )
        .groupBy(group_col, "track_id")
        .agg(
            count("*").alias("plays"),
            count("user_rows").alias("with_user"),
            F.sum("user_rows").alias("user_rows"),
        )
    )
    has_song = all_not_null("song_rows")
    return (
        skew_safe_join(
            track_counts,
            count_by_keys(songs, ["track_id"], "song_rows"),
            "track_id",
            "left",
        )
        .groupBy(group_col)
        .agg(
            total("plays").alias("input_plays"),
            total(when(~has_song, col("plays"))).alias("lost_at_songs"),
            total(when(has_song, col("plays") - col("with_user"))).alias(
                "lost_at_users"
            ),
            total(when(has_song, col("with_user"))).alias("matched_plays"),
            total(col("user_rows") * col("song_rows")).alias("joined_rows"),
        )
        .withColumn("inflation", safe_divide("joined_rows", "matched_plays"))
    )


def find_conflicting_keys(
    dimension: DataFrame, key: str, plays: DataFrame
) -> DataFrame:
    """Return each duplicate key with its row counts, differing columns and play count."""
    value_cols = [name for name in dimension.columns if name != key]
    distinct_rows = count_by_keys(
        dimension.filter(all_not_null(key)), [key, *map(named, value_cols)], "_copies"
    )

    def name_if_differing(name: str) -> Column:
        # Wrap in a struct so that min and max compare nulls instead of ignoring them.
        value = struct(named(name))
        return when(F.min(value) != F.max(value), name)

    duplicate_keys = (
        distinct_rows.groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            array_compact(array(*map(name_if_differing, value_cols))).alias(
                "differing_columns"
            ),
        )
        .filter(col("row_count") > 1)
    )
    return skew_safe_join(
        duplicate_keys, count_by_keys(plays, [key], "play_count"), key, "left"
    ).select(
        col(key).cast("string").alias("key_value"),
        "row_count",
        "distinct_rows",
        "differing_columns",
        coalesce("play_count", lit(0)).alias("play_count"),
    )
