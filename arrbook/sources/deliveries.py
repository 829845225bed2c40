"""Read delivered CSV files as a table of numbered raw lines for validation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the lines of all ``<directory>/<source table>/*.csv`` files. File names must sort in delivery order.

    Large files are split into blocks. Lines are numbered per block and then offset, so only the per-block
    counts go through a global window.
    """
    lines = spark.read.text(
        directory, pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias(
            "source_table"
        ),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line_text"),
    )
    file_keys = ["source_table", "file_name"]
    block_keys = [*file_keys, "file_block_start"]
    line_count = F.col("count")
    offsets = (
        lines.groupBy(*block_keys)
        .count()
        .withColumns(
            {
                "earlier_lines": F.sum(line_count).over(Window.orderBy(*block_keys))
                - line_count,
                "earlier_in_file": F.sum(line_count).over(
                    Window.partitionBy(*file_keys).orderBy(*block_keys)
                )
                - line_count,
            }
        )
    )
    row_number_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("scan_order")
    )
    return lines.join(offsets, block_keys).select(
        (F.col("earlier_lines") + row_number_in_block).alias("line_id"),
        *file_keys,
        (F.col("earlier_in_file") + row_number_in_block).alias("line_no"),
        "line_text",
    )
