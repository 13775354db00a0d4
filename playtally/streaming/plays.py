"""Streaming jobs that maintain one row per play or per session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64

from playtally.catalog.cleaning import NAME_DEFAULTS, fill_defaults
from playtally.functions.columns import isin_integers
from playtally.functions.times import date_of
from playtally.kpis.enrichment import enrich
from playtally.listeners.sessions import SESSION_GAP, merge_spans, aggregate_play_spans
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.plays import with_hour
from playtally.schemas import (
    DATE,
    INT,
    LONG,
    PLAY_KEY,
    PLAY_RECORDS_SCHEMA,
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
from playtally.workspace import materialize


class EnrichedPlays(DimensionJoinJob):
    """Appends plays enriched with the listening hour, cleaned song names and user country."""

    SCHEMA = build_schema(
        PLAY_RECORDS_SCHEMA,
        hour=INT,
        **dict.fromkeys(NAME_DEFAULTS, STRING),
        track_genre=STRING,
        user_country=STRING,
    )

    @property
    def table(self) -> ParquetTable:
        return self._flat("result", self.SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return with_hour(plays.select(*PLAY_KEY))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        songs, users = self.dimensions.snapshot()
        enriched_df = enrich(batch_df, fill_defaults(songs), users)
        self.table.append(enriched_df.select(*self.SCHEMA.names), str(batch_id))

    def result(self) -> DataFrame:
        return self.table.read()


class DistinctPlays(PlayStreamJob):
    """Deduplicates plays using null-safe equality, no matter how late a duplicate arrives.

    Streaming state would grow without bound, so each micro-batch is deduplicated against the
    output table instead, reading only the partitions for the batch's listening dates.
    """

    SCHEMA = build_schema(PLAY_RECORDS_SCHEMA, filed_under=DATE)
    # Sentinel partition date for plays with a null listen_time.
    UNDATED = "0001-01-01"

    @property
    def table(self) -> DatePartitionedTable:
        return self._dated("result", self.SCHEMA, "filed_under")

    def prepare(self, plays: DataFrame) -> DataFrame:
        partition_date = coalesce(date_of("listen_time"), lit(self.UNDATED).cast(DATE))
        return plays.select(*PLAY_KEY, partition_date.alias("filed_under"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.distinct()
        existing_df = self.table.read(collect_distinct_dates(batch_df, "filed_under"))
        # With existing rows on the left, Spark can broadcast a small batch and just scan history.
        duplicates_df = skew_safe_join(
            existing_df, incoming_df, PLAY_KEY, "left_semi", match_nulls=True
        )
        new_df = skew_safe_join(
            incoming_df, duplicates_df, PLAY_KEY, "left_anti", match_nulls=True
        )
        self.table.append(new_df, str(batch_id))

    def result(self) -> DataFrame:
        return self.table.read().select(*PLAY_KEY)


class ListeningSessions(PlayStreamJob):
    """Sessionizes plays incrementally; a late-arriving play can extend a session or merge two.

    Sessions are partitioned by end date and sorted by `share`, a hash bucket of the user ID. Each
    micro-batch reads only its users' buckets and merges only the sessions it could affect. It
    appends the merged sessions plus a retraction row (`sign` -1) for each one they replace, so no
    other session is rewritten.
    """

    SESSION = build_schema(
        user_id=LONG,
        session_start=TIMESTAMP_NTZ,
        session_end=TIMESTAMP_NTZ,
        play_count=LONG,
    )
    SCHEMA = build_schema(SESSION, sign=LONG, share=LONG, end_date=DATE)
    SHARES = 4096

    @property
    def table(self) -> DatePartitionedTable:
        return self._dated("result", self.SCHEMA, "end_date", "share", "user_id")

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.select("user_id", "listen_time")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.folder.recover()
        spans = materialize(aggregate_play_spans(batch_df).drop("slot"))
        affected_df = materialize(self._sessions_in_reach(spans))
        merged_df = merge_spans(affected_df.unionByName(spans)).withColumn(
            "sign", lit(1)
        )
        changelog_df = materialize(
            self._netted(
                union_tables([merged_df, affected_df.withColumn("sign", lit(-1))])
            )
        )
        self.table.append(changelog_df, str(batch_id))
        self.table.compact(
            collect_distinct_dates(changelog_df, "end_date"),
            self._netted,
            self.MOST_WRITES,
        )

    def _share(self) -> Column:
        return pmod(xxhash64("user_id"), lit(self.SHARES))

    def _netted(self, changelog_df: DataFrame) -> DataFrame:
        return (
            changelog_df.groupBy(*self.SESSION.names)
            .agg(F.sum("sign").alias("sign"))
            .filter(col("sign") != 0)
            .withColumns({"share": self._share(), "end_date": date_of("session_end")})
        )

    def _sessions_in_reach(self, spans: DataFrame) -> DataFrame:
        gap = lit(SESSION_GAP)
        earliest = F.min("session_start") - gap
        latest = F.max("session_end") + gap
        pruning_aggs = date_of(earliest).cast(STRING), collect_set(self._share())
        min_date, buckets = spans.agg(*pruning_aggs).first()
        dates = [date for date in self.table.dates() if min_date and date >= min_date]
        existing_df = self.table.read(dates).filter(isin_integers("share", buckets))
        user_bounds_df = spans.groupBy("user_id").agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
        overlapping_df = skew_safe_join(existing_df, user_bounds_df, "user_id").filter(
            "session_end >= earliest AND session_start <= latest"
        )
        return self._netted(overlapping_df).select(*self.SESSION.names)

    def result(self) -> DataFrame:
        return self._netted(self.table.read()).select(*self.SESSION.names)
