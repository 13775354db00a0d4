"""Deterministic stratified sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, least, lit, struct, xxhash64

from playtally.functions.columns import named, unique_column_name
from playtally.operators.joins import skew_safe_join
from playtally.operators.ordering import top_per_group


def physical_row_id() -> Column:
    """Return a unique ID for each row of a Parquet table, including duplicate rows."""
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, row_id: Column, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per group (all rows if fewer) and add their sampling `weight`.

    Sampling is uniform within a group. Rows are ranked by a hash of `row_id`, so results are stable
    across retries and reruns, and each task shuffles only its top rows per group.
    """
    hash_col = unique_column_name("draw", df)
    columns = [named(name) for name in df.columns]
    hashed_df = df.withColumn(hash_col, xxhash64(lit(seed), row_id))
    sampled_df = top_per_group(
        hashed_df, [group_col], [hash_col, *columns], sample_size
    )
    weight = count("*") / least(count("*"), lit(sample_size))
    weights = df.groupBy(group_col).agg(weight.alias("weight"))
    return skew_safe_join(
        sampled_df.select(*columns), weights, group_col, match_nulls=True
    )
