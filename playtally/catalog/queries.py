"""Catalog jobs and reports that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.catalog import cleaning, groups, performance, spellings
from playtally.kpis.enrichment import indexed
from playtally.schemas import SONGS_SCHEMA
from playtally.sources.csv_records import read_records
from playtally.sources.dataset import Dataset
from playtally.sources.tables import scratch_table


def fill_song_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song table with null artist, album and track names filled with defaults."""
    return cleaning.fill_defaults(Dataset(spark, data_dir).songs)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song table with the row numbers that indexed joins refer to as `index_x`."""
    return indexed(Dataset(spark, data_dir).songs, "track_id")


def consolidate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated table with one row per track."""
    table = scratch_table(spark, "tracks")
    table.replace(cleaning.consolidate_tracks(Dataset(spark, data_dir).songs))
    return table.read()


def song_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that loading the song export would add, remove or change."""
    dataset = Dataset(spark, data_dir)
    return cleaning.diff_catalogs(
        dataset.songs, read_records(dataset.raw_records("song_files"), SONGS_SCHEMA)
    )


def artist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays, listeners and the top track per artist, splitting multi-artist credits."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return performance.compute_artist_kpis(
        dataset.plays, cleaning.explode_track_artists(dataset.songs)
    )


def album_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each album's plays, unique listeners and listeners who played every track."""
    dataset = Dataset(spark, data_dir)
    return performance.compute_album_kpis(dataset.plays, dataset.songs)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of plays per genre."""
    dataset = Dataset(spark, data_dir)
    return performance.compute_catalog_coverage(dataset.plays, dataset.songs)


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists connected directly or transitively by shared credits."""
    return groups.find_collaboration_groups(Dataset(spark, data_dir).songs)


def same_recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids that refer to the same recording, with total plays per recording."""
    dataset = Dataset(spark, data_dir)
    return groups.group_duplicate_recordings(dataset.songs, dataset.plays)


def resolve_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspellings and case or encoding variants to a canonical artist name."""
    return spellings.resolve_artists(Dataset(spark, data_dir).songs)


def resolved_artist_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist KPIs by canonical name, combining all spelling variants."""
    dataset = Dataset(spark, data_dir, joined_by_track=True)
    return performance.compute_artist_kpis(
        dataset.plays, spellings.resolve_track_artists(dataset.songs)
    )
