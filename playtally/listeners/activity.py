"""Listener activity, engagement and retention metrics.

Plays are aggregated to days or weeks before any per-user window function runs, so window partition
size is bounded by the date range even for the most active users.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    unix_date,
    when,
)

from playtally.catalog.cleaning import track_genres
from playtally.functions.aggregates import safe_divide, top_value, total
from playtally.functions.columns import all_not_null
from playtally.functions.times import week_start
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.plays import deduplicate_plays, with_listen_date
from playtally.schemas import PLAY_KEY

EARLIEST_SIGNUP = date(1900, 1, 1)


def _compute_activity_stats(plays: DataFrame) -> DataFrame:
    """Compute each user's active days, longest daily streak, and first and last play times."""
    time_range_aggs = F.min("first_listen").alias("first_listen"), F.max(
        "last_listen"
    ).alias("last_listen")
    daily_activity = (
        with_listen_date(plays)
        .groupBy("user_id", "listen_date")
        .agg(
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("listen_date")
    )
    return (
        daily_activity.withColumn("streak", unix_date("listen_date") - row_number)
        .groupBy("user_id", "streak")
        .agg(count("*").alias("days"), *time_range_aggs)
        .groupBy("user_id")
        .agg(
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").cast("int").alias("longest_streak"),
            *time_range_aggs,
        )
    )


def build_listener_profiles(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Build one profile per user from deduplicated plays, including users with no plays."""
    user_track_counts = count_by_keys(
        deduplicate_plays(plays), ["user_id", "track_id"], "plays"
    )
    user_totals = user_track_counts.groupBy("user_id").agg(
        F.sum("plays").alias("play_count"), count("*").alias("distinct_tracks")
    )
    top_genres = (
        skew_safe_join(user_track_counts, track_genres(songs), "track_id")
        .groupBy("user_id", "track_genre")
        .agg(F.sum("plays").alias("plays"))
        .groupBy("user_id")
        .agg(top_value("track_genre", "plays").alias("favourite_genre"))
    )
    profiles = users.filter(all_not_null("user_id")).select("user_id").distinct()
    for metrics in (
        user_totals,
        _compute_activity_stats(plays.filter(all_not_null(*PLAY_KEY))),
        top_genres,
    ):
        profiles = profiles.join(metrics, "user_id", "left")
    return profiles.fillna(0)


def count_active_listeners(
    plays: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new listeners and exact rolling active listeners for each date with plays.

    Each active day covers its user until that user's next active day. Counting these by date and
    days covered gives a small table from which every window in `window_days` is computed.
    """
    max_window_days = max(window_days)
    plays_with_date = with_listen_date(
        plays.filter(all_not_null("user_id", "listen_time"))
    )
    user_window = Window.partitionBy("user_id").orderBy("listen_date")
    days_until_next = datediff(lead("listen_date").over(user_window), "listen_date")
    activity_intervals = (
        plays_with_date.select("user_id", "listen_date")
        .distinct()
        .select(
            "listen_date",
            least(days_until_next, lit(max_window_days)).alias("lasts"),
            (F.row_number().over(user_window) == 1).alias("is_first"),
        )
    )
    day_offset = col("age")
    listener_count = col("listeners")
    return (
        count_by_keys(activity_intervals, activity_intervals.columns, "listeners")
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("listen_date", day_offset).alias("listen_date"))
        .agg(
            *(
                total(when(day_offset < n, listener_count)).alias(f"listeners_{n}d")
                for n in window_days
            ),
            total(when((day_offset == 0) & col("is_first"), listener_count)).alias(
                "new_listeners"
            ),
            bool_or(day_offset == 0).alias("has_plays"),
        )
        .filter("has_plays")
        .drop("has_plays")
    )


def compute_cohort_retention(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention for each sign-up cohort, starting with the sign-up week.

    A user's cohort is the week of their earliest `created_at` that starts with a valid ISO date.
    """
    signup_date = regexp_extract(
        "created_at", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    ).try_cast("date")
    user_cohorts = (
        users.filter(
            all_not_null("user_id") & (signup_date >= lit(EARLIEST_SIGNUP.isoformat()))
        )
        .groupBy("user_id")
        .agg(week_start(F.min(signup_date)).alias("cohort_week"))
    )
    active_weeks = plays.select(
        "user_id", week_start("listen_time").alias("week")
    ).distinct()
    week_number = (datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    cohort_activity = skew_safe_join(active_weeks, user_cohorts, "user_id").filter(
        col("week") >= col("cohort_week")
    )
    active_counts = count_by_keys(
        cohort_activity, ["cohort_week", week_number], "active_users"
    )
    return active_counts.join(
        count_by_keys(user_cohorts, ["cohort_week"], "cohort_size"), "cohort_week"
    ).select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_users",
        safe_divide("active_users", "cohort_size").alias("retention"),
    )
