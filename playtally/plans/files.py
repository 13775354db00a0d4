"""File-based jobs: landing deliveries, compaction and the enriched CSV export."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playtally.kpis.enrichment import enrich
from playtally.plays import with_listen_date
from playtally.schemas import (
    DATE,
    PLAY_RECORDS_SCHEMA,
    SONGS_SCHEMA,
    STRING,
    USERS_SCHEMA,
    build_schema,
)
from playtally.sources.csv_export import export_csv, read_export
from playtally.sources.csv_records import get_valid_records, parse_records, read_records
from playtally.sources.folders import list_files
from playtally.sources.paths import StoragePath
from playtally.sources.tables import DatePartitionedTable
from playtally.sources.transfers import FAILED, copy_files_once

logger = logging.getLogger(__name__)

COMPACTED_PLAYS_SCHEMA = build_schema(
    PLAY_RECORDS_SCHEMA, object_key=STRING, listen_date=DATE
)


def land_files(spark: SparkSession, source: str, landing_dir: str) -> DataFrame:
    """Copy the top-level files in `source` to `landing_dir` and report each file's `outcome`.

    Files are copied verbatim, including headers, extra columns and invalid records. Earlier
    deliveries are never overwritten, and files that have already landed are skipped. A failed copy
    is reported with its `error` and does not stop the others.
    """
    source_path = StoragePath(spark, source)
    if not source_path.exists():
        raise FileNotFoundError(source)
    files = list_files(source_path, subfolders=False)
    report = copy_files_once(files, source_path, StoragePath(spark, landing_dir))
    failures = report.filter(col("outcome") == FAILED)
    if first_failure := failures.first():
        logger.warning(
            "%d files did not land, such as %s",
            failures.count(),
            first_failure.asDict(),
        )
    return report


def compact_plays(raw_plays: DataFrame, path: str) -> DatePartitionedTable:
    """Overwrite the table at `path` with the valid play records, in a few large files per date."""
    table = DatePartitionedTable(
        raw_plays.sparkSession, path, COMPACTED_PLAYS_SCHEMA, "listen_date"
    )
    table.replace(
        with_listen_date(
            get_valid_records(parse_records(raw_plays, PLAY_RECORDS_SCHEMA))
        )
    )
    return table


def summarize_by_date(compacted_plays: DataFrame) -> DataFrame:
    """Return play, source file and listener counts and the first and last listen time per date."""
    return compacted_plays.groupBy("listen_date").agg(
        count("*").alias("play_count"),
        count_distinct("object_key").alias("file_count"),
        count_distinct("user_id").alias("unique_listeners"),
        F.min("listen_time").alias("first_time"),
        F.max("listen_time").alias("last_time"),
    )


def export_enriched(
    raw_plays: DataFrame, raw_songs: DataFrame, raw_users: DataFrame, path: str
) -> DataFrame:
    """Join the three CSV sources, overwrite the CSV export at `path` and read it back."""
    enriched_plays = enrich(
        read_records(raw_plays, PLAY_RECORDS_SCHEMA),
        read_records(raw_songs, SONGS_SCHEMA),
        read_records(raw_users, USERS_SCHEMA),
    )
    export_csv(enriched_plays, path)
    return read_export(enriched_plays.sparkSession, path, enriched_plays.schema)
