"""Forecast hourly plays per country for the coming week.

The forecast is the product of a daily rate, a weekday factor and the hour's share of daily plays.
Recent weeks are weighted higher. Each country's weekday and hourly seasonality is smoothed toward
the global pattern, so a small country follows the global seasonality but keeps its own level.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, pmod, sequence

from playtally.functions.aggregates import safe_divide, total
from playtally.functions.times import timestamp_literal, time_slot_index
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import union_tables
from playtally.plays import filter_timestamped_plays, with_countries
from playtally.workspace import materialize

HALF_LIFE_WEEKS = 2
# Weight of the global seasonality prior, as an equivalent number of a country's own plays.
GLOBAL_PRIOR_PLAYS = 20_000

_HOUR = timedelta(hours=1)
_HOURS_PER_WEEK = 168


def _blended_share(season_col: str, hours_per_season: int) -> Column:
    """Return a country's smoothed share of plays for the row's value of `season_col`.

    Each value covers `hours_per_season` hours of the week.
    """
    country_window = Window.partitionBy("user_country")
    global_plays = col(f"all_by_{season_col}")
    global_share = safe_divide(
        global_plays * hours_per_season, F.sum(global_plays).over(country_window)
    )
    country_plays = F.sum("past").over(Window.partitionBy("user_country", season_col))
    return (country_plays + GLOBAL_PRIOR_PLAYS * global_share) / (
        F.sum("past").over(country_window) + GLOBAL_PRIOR_PLAYS
    )


def forecast_plays(plays: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Return `forecast_plays` and the `actual_plays` so far for the 168 hours from `cutoff`.

    The forecast uses only plays before the cutoff. Countries with no such plays are omitted.
    """
    hour = col("hour")
    hours_since_cutoff = time_slot_index("listen_time", _HOUR) - time_slot_index(
        timestamp_literal(cutoff), _HOUR
    )
    enriched_plays = with_countries(filter_timestamped_plays(plays), users).withColumn(
        "hour", hours_since_cutoff
    )
    hourly_counts = materialize(
        count_by_keys(enriched_plays, ["user_country", "hour"], "plays")
    )

    decay_weight = F.pow(0.5, -floor(hour / _HOURS_PER_WEEK + 1) / HALF_LIFE_WEEKS)
    history = hourly_counts.filter(hour < 0).withColumn("weight", decay_weight)
    hour_of_week = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    grid_inputs = [
        history.select("user_country")
        .distinct()
        .withColumns({"hour": hour_of_week, "past": lit(0.0)}),
        history.select(
            "user_country",
            pmod(hour, lit(_HOURS_PER_WEEK)).alias("hour"),
            (col("plays") * col("weight")).alias("past"),
        ),
        hourly_counts.filter(hour >= 0),
    ]
    grid = (
        union_tables(grid_inputs)
        .groupBy("user_country", "hour")
        .agg(F.sum("past").alias("past"), total("plays").alias("actual_plays"))
        .filter(col("past").isNotNull())
        .withColumns({"weekday": floor(hour / 24), "time_of_day": hour % 24})
        .withColumn("all_by_weekday", F.sum("past").over(Window.partitionBy("weekday")))
        .withColumn(
            "all_by_time_of_day", F.sum("past").over(Window.partitionBy("time_of_day"))
        )
    )

    # Normalize by observed days so gaps and partial weeks don't bias the rates downward.
    observed_days = history.select(floor(hour / 24).alias("day"), "weight").distinct()
    weekday_weights = observed_days.groupBy(pmod("day", lit(7)).alias("weekday")).agg(
        F.sum("weight").alias("observed")
    )
    country_total = F.sum("past").over(Window.partitionBy("user_country"))
    daily_rate = coalesce(
        safe_divide(country_total * _blended_share("weekday", 24), "observed"),
        safe_divide(country_total, observed_days.agg(F.sum("weight")).scalar()),
    )
    return grid.join(weekday_weights, "weekday", "left").select(
        "user_country",
        (timestamp_literal(cutoff) + lit(_HOUR) * hour).alias("hour_start"),
        coalesce(daily_rate * _blended_share("time_of_day", 7), lit(0.0)).alias(
            "forecast_plays"
        ),
        "actual_plays",
    )
