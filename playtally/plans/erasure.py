"""Erase accounts that are missing from the latest export from all stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from playtally.functions.aggregates import total
from playtally.functions.columns import all_not_null
from playtally.functions.csv_text import to_integer
from playtally.operators.joins import skew_safe_join, union_tables, union_with_labels
from playtally.schemas import STRING
from playtally.sources.csv_files import read_files
from playtally.sources.csv_records import drop_header_rows, field_text
from playtally.sources.folders import list_files
from playtally.sources.paths import StoragePath
from playtally.sources.scrubbing import scrub_csv, scrub_parquet
from playtally.sources.tables import ParquetTable
from playtally.workspace import (
    discarding_steps,
    materialize,
    new_intermediate_path,
    store_step,
)

_LOCATION_COLUMNS = ("table_name", "file_name")


def find_withdrawn_accounts(users: DataFrame, export: DataFrame) -> DataFrame:
    """Return the `user_id`s in `users` that appear in no raw record of `export`, valid or invalid.

    An export with no IDs is treated as a failed export, so no accounts are returned.
    """
    exported_ids = drop_header_rows(export).select(
        to_integer(field_text("user_id")).alias("user_id")
    )
    exported_ids = materialize(exported_ids.distinct().dropna())
    stored_ids = users.filter(all_not_null("user_id")).select("user_id").distinct()
    return (
        exported_ids
        if exported_ids.isEmpty()
        else skew_safe_join(stored_ids, exported_ids, "user_id", "left_anti")
    )


def _scan_user_locations(
    users: ParquetTable, plays: ParquetTable, folders: Sequence[StoragePath]
) -> DataFrame:
    """Return the location and `user_id` of every stored row.

    Rows with `weight` 0 are placeholders that keep empty locations in the result.
    """
    is_record = col("record_number") > 0
    raw_df = union_tables(
        read_files(materialize(list_files(folder)), folder) for folder in folders
    )
    placeholder_df = users.spark.range(1).select(lit(0).alias("weight"))
    unit_weight = lit(1).alias("weight")
    tables = {
        "users": union_tables(
            [users.read().select("user_id", unit_weight), placeholder_df]
        ),
        "plays": plays.read().select(
            "user_id", unit_weight, col("source_file").alias("file_name")
        ),
        "play_files": raw_df.select(
            when(is_record, to_integer(field_text("user_id"))).alias("user_id"),
            is_record.cast("int").alias("weight"),
            col("object_key").cast(STRING).alias("file_name"),
        ),
    }
    return union_with_labels("table_name", tables)


def erase_withdrawn_accounts(
    export: DataFrame,
    users: ParquetTable,
    plays: ParquetTable,
    play_folders: Sequence[str],
) -> DataFrame:
    """Erase withdrawn accounts from both tables and from the CSV files in `play_folders`.

    Accounts are selected by `find_withdrawn_accounts`. Previous table versions and files left by an
    interrupted run are also scrubbed; no other job may write concurrently. The user table is
    scrubbed last so that a rerun after an interruption finds the same accounts.

    Returns an audit report per `table_name` and `file_name`: `rows_before`, `rows_after` (read back
    from storage) and the number of `erased_accounts`.
    """
    folders = [StoragePath(users.spark, folder) for folder in play_folders]
    folders += [
        folder / "_claimed" for folder in folders if (folder / "_claimed").exists()
    ]
    report_path = new_intermediate_path(users.spark)
    # Intermediate tables contain erased user IDs, so only the report may persist after this block.
    with discarding_steps():
        withdrawn_ids = materialize(find_withdrawn_accounts(users.read(), export))
        flagged_ids = withdrawn_ids.withColumn("erased", col("user_id"))
        counts_before = materialize(
            skew_safe_join(
                _scan_user_locations(users, plays, folders),
                flagged_ids,
                "user_id",
                "left",
            )
            .groupBy(*_LOCATION_COLUMNS)
            .agg(
                F.sum("weight").alias("before"),
                count_distinct("erased").alias("accounts"),
            )
        )
        for folder in folders:
            scrub_csv(folder, withdrawn_ids)
        for table in (plays, users):
            scrub_parquet(table.folder.history, withdrawn_ids)
            scrub_parquet(table.folder.path, withdrawn_ids)
        counts = union_tables(
            [counts_before, _scan_user_locations(users, plays, folders)]
        ).groupBy(*_LOCATION_COLUMNS)
        counts = counts.agg(
            total("before").alias("rows_before"),
            total("weight").alias("rows_after"),
            total("accounts").alias("erased_accounts"),
        )
        return store_step(counts, report_path)
