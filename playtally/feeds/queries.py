"""Sample feed queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.feeds.crew import format_messages, parse_payloads
from playtally.sources.dataset import Dataset


def crew_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored responses into a typed, nested table, flagging those that used the fallback."""
    return parse_payloads(Dataset(spark, data_dir).crew_responses)


def crew_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one message per person in each response."""
    return format_messages(crew_payload_fields(spark, data_dir))
