"""Concurrent play metrics for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from playtally.catalog.cleaning import get_track_durations
from playtally.functions.aggregates import top_value
from playtally.functions.times import timestamp_literal, microseconds
from playtally.operators.joins import skew_safe_join
from playtally.plays import deduplicate_plays

# Longer tracks are treated as data errors and excluded.
MAX_PLAY_DURATION_MS = 86_400_000

_EPOCH = date(1970, 1, 1)
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


def _floor_to_unit(epoch_micros: Column, unit_micros: int) -> Column:
    return epoch_micros - pmod(epoch_micros, lit(unit_micros))


def _micros_to_timestamp(column_name: str) -> Column:
    return timestamp_literal(_EPOCH) + lit(timedelta(microseconds=1)) * col(column_name)


def _compute_concurrency_deltas(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the net concurrency `change` and play `starts` per `instant` (epoch microseconds).

    A play that crosses an hour boundary is added again at the start of the next hour, so each hour
    counts from zero and no global running total is needed.
    """
    durations = get_track_durations(songs).filter(
        col("duration_ms") <= MAX_PLAY_DURATION_MS
    )
    start = col("start")
    end = col("end")
    hour = col("hour")
    is_increment = col("change") == 1
    return (
        skew_safe_join(deduplicate_plays(plays), durations, "track_id")
        .withColumn(
            "start", microseconds(col("listen_time") - timestamp_literal(_EPOCH))
        )
        .withColumn("end", start + col("duration_ms") * 1000)
        .withColumn(
            "hour",
            explode(
                sequence(
                    _floor_to_unit(start, _MICROS_PER_HOUR),
                    end - 1,
                    lit(_MICROS_PER_HOUR),
                )
            ),
        )
        .withColumn("change", explode(lit([1, -1])))
        .filter(is_increment | (end < hour + _MICROS_PER_HOUR))
        .groupBy(
            when(is_increment, greatest(start, hour)).otherwise(end).alias("instant")
        )
        .agg(
            F.sum("change").alias("change"),
            count_if(is_increment & (start >= hour)).alias("starts"),
        )
    )


def _roll_up_peaks(intervals: DataFrame, unit_micros: int) -> DataFrame:
    """Roll up consecutive intervals, each with its own `peak` and `change`, into longer periods."""
    running_window = Window.partitionBy("period").orderBy("instant")
    adjusted_peak = F.sum("change").over(running_window) - col("change") + col("peak")
    return (
        intervals.withColumn("period", _floor_to_unit(col("instant"), unit_micros))
        .withColumn("peak", adjusted_peak)
        .groupBy("period")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.max("peak").alias("peak"),
            top_value("instant", "peak").alias("instant"),
        )
    )


def compute_peak_concurrency(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute peak concurrency, and when it is first reached, for each hour in which plays start.

    Plays are deduplicated and assumed to last the full track duration. The sweep aggregates by
    minute and then by hour, so even a very busy hour is distributed across many tasks.
    """
    deltas = _compute_concurrency_deltas(plays, songs).withColumn("peak", col("change"))
    return (
        _roll_up_peaks(_roll_up_peaks(deltas, _MICROS_PER_MINUTE), _MICROS_PER_HOUR)
        .filter(col("starts") > 0)
        .select(
            _micros_to_timestamp("period").alias("hour_start"),
            col("starts").alias("started_plays"),
            col("peak").alias("peak_plays"),
            _micros_to_timestamp("instant").alias("peak_time"),
        )
    )
