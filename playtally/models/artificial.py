"""Bot detection for accounts whose automated listening inflates the KPIs.

Three signals are computed on deduplicated plays, so redelivered files don't cause false positives:

- `looping`: two random plays from the account are likely to be the same track.
- `nonstop`: the account is active in nearly every hour of the day.
- `overlapping`: the total duration of the tracks it starts far exceeds its active hours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from playtally.catalog.cleaning import get_track_durations
from playtally.functions.aggregates import safe_divide, top_value
from playtally.functions.columns import all_not_null
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join
from playtally.plays import deduplicate_plays, with_listen_date

# Signal -> (metric column, highest normal value, value at which the signal reaches full strength).
BOT_SIGNALS = {
    "looping": ("repeat_chance", 0.2, 0.6),
    "nonstop": ("hours_per_day", 14.0, 22.0),
    "overlapping": ("music_per_hour", 4.0, 10.0),
}
# Play count at which the signals get half weight.
EVIDENCE_PLAYS = 25
FLAG_THRESHOLD = 0.5

_SECONDS_PER_HOUR = 3600


def _compute_track_metrics(plays: DataFrame, songs: DataFrame) -> DataFrame:
    track_plays = count_by_keys(plays, ["user_id", "track_id"], "plays")
    count = col("plays").cast("double")
    # Use the median duration so sampling a few very long tracks isn't mistaken for overlap.
    median_seconds = percentile(ceil(col("duration_ms") / 1000), 0.5, col("plays"))
    music_seconds = F.sum(when(all_not_null("duration_ms"), count)) * median_seconds
    repeat_chance = safe_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    return (
        skew_safe_join(track_plays, get_track_durations(songs), "track_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("play_count"),
            top_value("track_id", "plays").alias("top_track"),
            F.max("plays").alias("top_track_plays"),
            coalesce(repeat_chance, lit(0.0)).alias("repeat_chance"),
            (coalesce(music_seconds, lit(0.0)) / _SECONDS_PER_HOUR).alias(
                "music_hours"
            ),
        )
    )


def _compute_time_metrics(plays: DataFrame) -> DataFrame:
    active_hours = bit_count(bit_or(expr("shiftleft(1, hour(listen_time))")))
    # Weight days by play count so low-activity days don't mask automated ones.
    hours_per_day = safe_divide(F.sum(col("hours") * col("plays")), F.sum("plays"))
    return (
        with_listen_date(plays)
        .groupBy("user_id", "listen_date")
        .agg(active_hours.alias("hours"), F.count("*").alias("plays"))
        .groupBy("user_id")
        .agg(F.sum("hours").alias("active_hours"), hours_per_day.alias("hours_per_day"))
    )


def _signal_strength(metric: str, lower_bound: float, upper_bound: float) -> Column:
    scaled = (col(metric) - lower_bound) / (upper_bound - lower_bound)
    return greatest(lit(0.0), least(lit(1.0), scaled))


def score_accounts(plays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Return each listener's bot `score` (0 to 1), triggered signals (`signs`) and metrics.

    The score is the maximum signal strength, discounted for listeners with few plays.
    """
    deduplicated_plays = deduplicate_plays(plays)
    strengths = {name: _signal_strength(*spec) for name, spec in BOT_SIGNALS.items()}
    evidence_weight = col("play_count") / (col("play_count") + EVIDENCE_PLAYS)
    signals = [
        when(strength >= FLAG_THRESHOLD, name) for name, strength in strengths.items()
    ]
    return (
        _compute_track_metrics(deduplicated_plays, songs)
        .join(_compute_time_metrics(deduplicated_plays), "user_id")
        .join(count_by_keys(users, ["user_id"], "user_rows"), "user_id", "left")
        .withColumn("music_per_hour", col("music_hours") / col("active_hours"))
        .withColumn("score", greatest(*strengths.values()) * evidence_weight)
        .select(
            "user_id",
            "score",
            (col("score") >= FLAG_THRESHOLD).alias("flagged"),
            array_compact(array(*signals)).alias("signs"),
            all_not_null("user_rows").alias("has_account"),
            "play_count",
            "top_track",
            "top_track_plays",
            *(metric for metric, _, _ in BOT_SIGNALS.values()),
        )
    )


def filter_organic_users(
    plays: DataFrame, songs: DataFrame, users: DataFrame
) -> DataFrame:
    """Remove flagged accounts from `users`, so KPIs built on the result exclude their plays."""
    flagged_users = (
        score_accounts(plays, songs, users).filter("flagged").select("user_id")
    )
    return skew_safe_join(users, flagged_users, "user_id", "left_anti")
