"""Streaming jobs that incrementally update KPIs and track rankings."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, sequence, window

from playtally.functions.columns import all_not_null, isin_integers
from playtally.functions.times import date_of, hour_start, time_slot_index
from playtally.kpis.enrichment import count_track_plays
from playtally.kpis.measures import (
    genre_kpis_from_counts,
    get_matched_listeners,
    period_kpis_from_counts,
)
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.operators.ordering import top_per_group
from playtally.plays import filter_timestamped_plays, with_listen_date
from playtally.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from playtally.sources.tables import (
    DatePartitionedTable,
    ParquetTable,
    collect_distinct_dates,
)
from playtally.streaming.base import DimensionJoinJob, PlayStreamJob
from playtally.workspace import cached, materialize


class RunningGenreKpis(DimensionJoinJob):
    """Maintains cumulative genre KPIs over all plays.

    The KPIs are derived from a running count per track, so the cost of a batch depends on the size
    of the batch and the catalogue, not on the play history.
    """

    SCHEMA = build_schema(
        track_genre=STRING,
        listen_count=LONG,
        average_track_duration=DOUBLE,
        popularity_index=LONG,
        most_popular_track=STRING,
    )

    @property
    def counts(self) -> ParquetTable:
        return self._flat("counts", build_schema(track_id=STRING, plays=LONG))

    @property
    def table(self) -> ParquetTable:
        return self._flat("result", self.SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.select("user_id", "track_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        songs, users = self.dimensions.snapshot()

        def add_batch_counts(counts_df: DataFrame) -> DataFrame:
            combined_df = counts_df.unionByName(count_track_plays(batch_df, users))
            return combined_df.groupBy("track_id").agg(F.sum("plays").alias("plays"))

        self.counts.update(add_batch_counts, str(batch_id))
        self.table.replace(genre_kpis_from_counts(self.counts.read(), songs))

    def result(self) -> DataFrame:
        return self.table.read()


class CalendarHourKpis(DimensionJoinJob):
    """Maintains exact KPIs for every calendar hour, updating past hours when late plays arrive.

    Each batch is stored as hourly summaries of its play counts per track and its listeners. Only
    the affected hours are then recomputed. Summaries are sorted by `slot`, the hour index, so that
    scans skip all other hours.
    """

    HOUR = ("listen_date", "hour_start")
    SUMMARY = build_schema(
        listen_date=DATE,
        hour_start=TIMESTAMP_NTZ,
        slot=LONG,
        track_id=STRING,
        user_id=LONG,
        plays=LONG,
    )
    SCHEMA = build_schema(
        listen_date=DATE,
        hour_start=TIMESTAMP_NTZ,
        unique_listeners=LONG,
        top_artists=STRING,
        track_diversity_index=DOUBLE,
    )

    @property
    def summaries(self) -> DatePartitionedTable:
        return self._dated("summaries", self.SUMMARY, "listen_date", "slot")

    @property
    def table(self) -> DatePartitionedTable:
        return self._dated("result", self.SCHEMA, "listen_date")

    def prepare(self, plays: DataFrame) -> DataFrame:
        plays_with_hour = with_listen_date(filter_timestamped_plays(plays)).withColumn(
            "hour_start", hour_start("listen_time")
        )
        return plays_with_hour.select(*self.HOUR, "user_id", "track_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        songs, users = self.dimensions.snapshot()
        slot_col = time_slot_index("hour_start", timedelta(hours=1))
        with cached(batch_df):
            affected_hours = (
                batch_df.select(col("listen_date").cast(STRING), slot_col)
                .distinct()
                .collect()
            )
            counts_df = count_track_plays(batch_df, users, self.HOUR, in_place=True)
            listeners_df = get_matched_listeners(
                batch_df, songs, users, self.HOUR, played=batch_df
            )
            summary_df = union_tables([counts_df, listeners_df]).withColumn(
                "slot", slot_col
            )
            self.summaries.append(summary_df, str(batch_id))
        dates = {date for date, _ in affected_hours}
        slots = {slot for _, slot in affected_hours}
        recomputed_df = self._kpis(
            self.summaries.read(dates).filter(isin_integers("slot", slots)), songs
        )

        def replace_affected_hours(existing_df: DataFrame) -> DataFrame:
            return union_tables(
                [
                    existing_df.withColumn("slot", slot_col).filter(
                        ~isin_integers("slot", slots)
                    ),
                    recomputed_df,
                ]
            )

        self.table.update(lambda: dates, replace_affected_hours)
        self.summaries.compact(dates, self._summed, self.MOST_WRITES)

    def _summed(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*self.SUMMARY.names[:-1]).agg(
            F.sum("plays").alias("plays")
        )

    def _kpis(self, summaries_df: DataFrame, songs: DataFrame) -> DataFrame:
        counts_df = (
            summaries_df.filter(all_not_null("plays"))
            .groupBy(*self.HOUR, "track_id")
            .agg(F.sum("plays").alias("plays"))
        )
        listeners_df = (
            summaries_df.filter(all_not_null("user_id"))
            .select(*self.HOUR, "user_id")
            .distinct()
        )
        return period_kpis_from_counts(counts_df, listeners_df, songs, self.HOUR)

    def result(self) -> DataFrame:
        return self.table.read().drop("listen_date")


@dataclass
class TrendingTracks(PlayStreamJob):
    """Maintains the most played tracks per sliding event-time window.

    Each batch is stored as play counts per track and *pane*, a time interval within which no
    window starts or ends. Only the affected windows are then re-ranked from their panes. No counts
    are held in memory between batches, regardless of how late plays arrive.
    """

    WINDOW = ("window_start", "window_end")
    COUNTS = build_schema(
        pane_date=DATE, pane=TIMESTAMP_NTZ, track_id=STRING, plays=LONG
    )
    SCHEMA = build_schema(
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        rank=INT,
        track_id=STRING,
        play_count=LONG,
    )

    length: str = "24 hours"
    slide: str = "6 hours"
    places: int = 5

    @property
    def counts(self) -> DatePartitionedTable:
        return self._dated("counts", self.COUNTS, "pane_date", "track_id")

    @property
    def table(self) -> ParquetTable:
        return self._flat("result", self.SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        interval_exprs = (
            f"INTERVAL '{duration}'" for duration in (self.length, self.slide)
        )
        durations = self.spark.range(1).selectExpr(*interval_exprs).first()
        pane_micros = math.gcd(
            *(duration // timedelta(microseconds=1) for duration in durations)
        )
        pane_col = window("listen_time", f"{pane_micros} microseconds")["start"].alias(
            "pane"
        )
        valid_df = plays.filter(all_not_null("track_id", "listen_time"))
        return valid_df.select(pane_col, "track_id").withColumn(
            "pane_date", date_of("pane")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            panes_df = batch_df.select("pane").distinct()
            affected_windows_df = materialize(
                self._in_windows(panes_df).select(*self.WINDOW).distinct()
            )
            self.counts.append(
                count_by_keys(batch_df, self.COUNTS.names[:-1], "plays"), str(batch_id)
            )
        dates = set(
            collect_distinct_dates(
                affected_windows_df, explode(sequence(*map(date_of, self.WINDOW)))
            )
        )
        totals_df = (
            skew_safe_join(
                self._in_windows(self.counts.read(dates)),
                affected_windows_df,
                self.WINDOW,
                "left_semi",
            )
            .groupBy(*self.WINDOW, "track_id")
            .agg(F.sum("plays").alias("play_count"))
        )
        recomputed_df = top_per_group(
            totals_df, self.WINDOW, [desc("play_count"), "track_id"], self.places
        )

        def replace_affected_windows(existing_df: DataFrame) -> DataFrame:
            return union_tables(
                [
                    skew_safe_join(
                        existing_df, affected_windows_df, self.WINDOW, "left_anti"
                    ),
                    recomputed_df,
                ]
            )

        self.table.update(replace_affected_windows)
        self.counts.compact(dates, self._summed, self.MOST_WRITES)

    def _in_windows(self, df: DataFrame) -> DataFrame:
        """Expand each row into one row per sliding window that contains its pane."""
        windowed_df = df.withColumn("window", window("pane", self.length, self.slide))
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return windowed_df.withColumns(bounds).drop("window")

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self.COUNTS.names[:-1]).agg(
            F.sum("plays").alias("plays")
        )

    def result(self) -> DataFrame:
        return self.table.read()
