"""Date-partitioned tables that are updated incrementally, one delivery at a time.

The caller assigns each delivery an ID. Reapplying an ID, for example after a failure, is idempotent.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from playtally.functions.columns import all_not_null
from playtally.functions.times import date_of
from playtally.kpis.measures import build_kpi_rows
from playtally.operators.counting import preaggregate_duplicates
from playtally.plays import filter_timestamped_plays, with_listen_date
from playtally.schemas import (
    DATE,
    KPI_SCHEMA,
    LONG,
    PLAY_KEY,
    PLAY_RECORDS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from playtally.session import get_shuffle_partitions
from playtally.sources.tables import (
    DatePartitionedTable,
    ParquetTable,
    collect_distinct_dates,
)
from playtally.workspace import discarding_steps

DATED_PLAYS_SCHEMA = build_schema(PLAY_RECORDS_SCHEMA, listen_date=DATE)
PLAY_HISTORY_SCHEMA = build_schema(
    DATED_PLAYS_SCHEMA,
    copies=LONG,
    first_landed_at=TIMESTAMP_NTZ,
    last_landed_at=TIMESTAMP_NTZ,
    first_file=STRING,
)


def _dated_kpi_table(
    spark: SparkSession, path: str, date_col: str
) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark,
        path,
        build_schema(build_schema(**{date_col: DATE}), KPI_SCHEMA),
        date_col,
    )


class DailyKpis:
    """KPIs per listen date, stored in `folder` and updated for late-arriving plays.

    Distinct counts and top-ranked values are not additive across deliveries. Plays are therefore
    stored by date, and any partition that receives new plays is recomputed in full.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.plays = DatePartitionedTable(
            spark, f"{folder}/plays", DATED_PLAYS_SCHEMA, "listen_date", ["track_id"]
        )
        self.table = _dated_kpi_table(spark, f"{folder}/kpis", "listen_date")

    @discarding_steps()
    def apply(
        self, delivery_id: str, plays: DataFrame, songs: DataFrame, users: DataFrame
    ) -> None:
        """Append a delivery and recompute the affected dates, ignoring plays with no `listen_time`."""
        dated_plays = with_listen_date(filter_timestamped_plays(plays))
        if affected_dates := collect_distinct_dates(dated_plays, "listen_date"):
            self.plays.append(dated_plays, delivery_id)
            kpi_rows = build_kpi_rows(
                self.plays.read(affected_dates), songs, users, ["listen_date"]
            )
            self.table.replace_dates(kpi_rows, affected_dates)


@discarding_steps()
def backfill_runs(
    plays: DataFrame, songs: DataFrame, users: DataFrame, path: str
) -> DatePartitionedTable:
    """Backfill KPIs in a single pass, as if a daily run had processed each day's arrivals.

    Only the `run_date` partitions that occur in `plays` are overwritten.
    """
    table = _dated_kpi_table(plays.sparkSession, path, "run_date")
    dated_plays = plays.withColumn("run_date", date_of("landed_at"))
    kpi_rows = build_kpi_rows(dated_plays, songs, users, ["run_date"])
    table.replace_dates(kpi_rows, collect_distinct_dates(dated_plays, "run_date"))
    return table


class PlayHistory:
    """Deduplicated plays with their delivery counts and arrival times, stored in `folder`.

    Duplicates share a listen date, so a delivery rewrites only the affected partitions. A single
    shuffle, by date and hash bucket, both co-locates duplicates and determines the file layout.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DatePartitionedTable(
            spark, f"{folder}/history", PLAY_HISTORY_SCHEMA, "listen_date"
        )
        self.incomplete = ParquetTable(spark, f"{folder}/incomplete")

    def merge(self, delivery_id: str, plays: DataFrame) -> None:
        """Upsert plays, quarantining those with a null user, track or listen time."""
        is_complete = all_not_null(*PLAY_KEY)
        self.incomplete.append(plays.filter(~is_complete), delivery_id)
        complete_plays = plays.filter(is_complete).select(
            *PLAY_KEY, "landed_at", "source_file"
        )
        get_affected_dates = cache(
            lambda: collect_distinct_dates(complete_plays, date_of("listen_time"))
        )
        incoming_df = with_listen_date(preaggregate_duplicates(complete_plays)).select(
            *DATED_PLAYS_SCHEMA.names,
            "copies",
            col("landed_at").alias("first_landed_at"),
            col("landed_at").alias("last_landed_at"),
            col("source_file").alias("first_file"),
        )

        def upsert_plays(existing_df: DataFrame) -> DataFrame:
            first_arrival = F.min(struct("first_landed_at", "first_file"))
            num_buckets = 1 + 2 * get_shuffle_partitions(
                existing_df.sparkSession
            ) // max(len(get_affected_dates()), 1)
            return (
                existing_df.unionByName(incoming_df)
                .withColumn("share", pmod(xxhash64(*PLAY_KEY), lit(num_buckets)))
                .repartition("listen_date", "share")
                .groupBy("listen_date", *PLAY_KEY, "share")
                .agg(
                    F.sum("copies").alias("copies"),
                    first_arrival["first_landed_at"].alias("first_landed_at"),
                    F.max("last_landed_at").alias("last_landed_at"),
                    first_arrival["first_file"].alias("first_file"),
                )
            )

        self.table.update(
            get_affected_dates, upsert_plays, delivery_id, rebalance=False
        )
