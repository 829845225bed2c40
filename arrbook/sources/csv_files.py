"""Lossless CSV reads and writes: RFC 4180 quoting, a header in each file and no whitespace trimming."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so keep each one small enough for a single task to read.
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, location: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Overwrite a CSV directory. Nulls and empty strings are both written as empty fields.

    Sort order is preserved when the files are read in file name order.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=records_per_file).mode(
        "overwrite"
    ).csv(location)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema, failing fast on a mismatched header or value."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(location)


def record_position_columns() -> list[Column]:
    """Return columns for each record's file name and scan order. Select them directly after :func:`read_csv`."""
    return [
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("scan_order"),
    ]


def with_record_numbers(df: DataFrame, folder: str) -> DataFrame:
    """Replace :func:`record_position_columns` with a 1-based ``record_no`` per directory, in file name order.

    ``folder`` names the column that identifies the directory. Records are numbered per file and then offset,
    so only the per-file counts go through a directory-wide window.
    """
    file_keys = [folder, "file"]
    running_count = F.sum("count").over(Window.partitionBy(folder).orderBy("file"))
    offsets = (
        df.groupBy(*file_keys)
        .count()
        .select(*file_keys, (running_count - F.col("count")).alias("offset"))
    )
    row_number_in_file = F.row_number().over(
        Window.partitionBy(*file_keys).orderBy("scan_order")
    )
    numbered_df = df.join(offsets, file_keys).withColumn(
        "record_no", F.col("offset") + row_number_in_file
    )
    return numbered_df.drop("file", "scan_order", "offset")
