"""Size-bounded sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `row_hash`, a 64-bit hash of the row content.

    Rows that are unlikely to be selected are filtered out first, so the tasks emit about twice the
    sample size in total, regardless of the number of tasks.
    """
    fraction = (2 * max_rows + 20) / max(1, df.count())
    if fraction < 1:
        df = df.filter(row_hash < int((fraction - 0.5) * 2**64))
    return df.orderBy(row_hash).limit(max_rows)
