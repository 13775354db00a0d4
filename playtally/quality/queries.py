"""Profiling and data quality queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from playtally.catalog.cleaning import fill_defaults
from playtally.functions.times import date_of
from playtally.operators.joins import union_with_labels
from playtally.quality import checks, deliveries
from playtally.schemas import PLAY_KEY, PLAY_RECORDS_SCHEMA
from playtally.sources.dataset import Dataset
from playtally.sources.tables import scratch_table


def inputs_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the users, songs and pending play files required for a run are present."""
    dataset = Dataset(spark, data_dir)
    pending_files = deliveries.filter_unarchived_files(dataset.play_files)
    return checks.check_readiness(
        {"users": dataset.users, "songs": dataset.songs, "play_files": pending_files}
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve key and value checks on the plays, songs and users tables as stored."""
    dataset = Dataset(spark, data_dir)
    return checks.validate(
        dataset.stored("plays"), dataset.stored("songs"), dataset.stored("users")
    )


def quarantine_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plays into clean and quarantine tables, and return the quarantined rows."""
    clean_table = scratch_table(spark, "clean_plays")
    quarantine_table = scratch_table(spark, "rejected_plays")
    checks.quarantine_plays(
        *Dataset(spark, data_dir).star, clean_table, quarantine_table
    )
    return quarantine_table.read()


def reconcile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays dropped or duplicated by the dimension joins, per landing date."""
    plays, songs, users = Dataset(spark, data_dir).star
    dated_plays = plays.withColumn("landed_date", date_of("landed_at"))
    return checks.reconcile_join(dated_plays, songs, users, "landed_date")


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate track and user IDs, which cause fan-out when joined to plays."""
    plays, songs, users = Dataset(spark, data_dir).star
    return union_with_labels(
        "table_name",
        {
            "songs": checks.find_conflicting_keys(songs, "track_id", plays),
            "users": checks.find_conflicting_keys(users, "user_id", plays),
        },
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each listen date's plays take to arrive."""
    return deliveries.summarize_late_arrivals(Dataset(spark, data_dir).plays)


def profile_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, missing values and unparseable values for each play file."""
    raw_records = Dataset(spark, data_dir).raw_records("play_files")
    return deliveries.profile_files(raw_records, PLAY_RECORDS_SCHEMA)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List play files with their sizes, flagging those that would collide in a flat archive."""
    files = Dataset(spark, data_dir).play_files
    listing = files.withColumn("size_bytes", octet_length("body").cast("long"))
    return deliveries.build_file_manifest(listing)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play files that duplicate an earlier file under a different object key."""
    return deliveries.find_duplicate_files(Dataset(spark, data_dir).play_files)
