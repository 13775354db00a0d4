"""CSV exports that round-trip without loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.commits import KEEP_VERSIONS, DataFolder

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
RECORDS_PER_FILE = 100_000

# Spark's defaults escape with backslashes, trim whitespace and truncate timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(
    df: DataFrame, path: str, keep_versions: int | None = KEEP_VERSIONS
) -> None:
    """Overwrite the export at `path` with a folder of CSV files, each with a header."""
    writer = df.write.format("csv").options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    DataFolder(df.sparkSession, path, keep_versions).replace(lambda: (writer, None))


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Empty strings are read as null, as with any other CSV file."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    reader = (
        spark.read.format("csv")
        .schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, **strict_options)
    )
    return DataFolder(spark, path).read(reader)
