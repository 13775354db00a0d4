"""Common transformations of the plays table used by reports."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from playtally.functions.columns import all_not_null
from playtally.functions.times import timestamp_literal, date_of
from playtally.operators.joins import skew_safe_join
from playtally.schemas import PLAY_KEY


def filter_timestamped_plays(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null `listen_time`."""
    return plays.filter(all_not_null("listen_time"))


def with_hour(plays: DataFrame) -> DataFrame:
    """Add `hour`, the hour of day at which each play started: 0 to 23, or null."""
    return plays.withColumn("hour", hour("listen_time"))


def with_listen_date(plays: DataFrame) -> DataFrame:
    """Add `listen_date`, the date on which each play started, or null."""
    return plays.withColumn("listen_date", date_of("listen_time"))


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Return the distinct play keys (user, track and listen time), dropping any with nulls."""
    return plays.filter(all_not_null(*PLAY_KEY)).select(*PLAY_KEY).distinct()


def with_countries(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Join each play to every distinct, non-null `user_country` of its user."""
    countries = users.filter(all_not_null("user_country")).select(
        "user_id", "user_country"
    )
    return skew_safe_join(plays, countries.distinct(), "user_id")


def split_deliveries(
    df: DataFrame, cutoffs: Sequence[date]
) -> Iterator[tuple[str, DataFrame]]:
    """Split `df` by `landed_at` at ascending `cutoffs`, yielding (delivery ID, DataFrame) pairs."""
    for delivery_number, (start, end) in enumerate(
        zip([None, *cutoffs], [*cutoffs, None]), start=1
    ):
        delivery_df = (
            df.filter(col("landed_at") >= timestamp_literal(start)) if start else df
        )
        yield str(delivery_number), (
            delivery_df.filter(col("landed_at") < timestamp_literal(end))
            if end
            else delivery_df
        )
