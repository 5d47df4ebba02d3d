"""Reading text files as lines with their position, without numbering them in one task.

Spark's text reader keeps lines of one file split in order within a task. Each line's position is
its index within its split (from monotonically_increasing_id, taken right after the scan) plus the
line count of the earlier splits of the same file; the split counts are a table of one row per
split, small next to the data, joined back without a size-unchecked broadcast. Files are ordered by name, which for folders written by Spark is the order of their part
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file, file_rank (0-based, by file name), line_no (0-based within the file), position
    (0-based over all files in name order) and value, for every line under `path`."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mono"),
        "value",
    )
    splits = raw.groupBy("file", "block", "_pid").agg(F.min("_mono").alias("_first"), F.count("*").alias("_n"))
    w_file = Window.partitionBy("file").orderBy("block")
    w_all = Window.orderBy("file", "block")
    offsets = splits.select(
        "file",
        "block",
        "_pid",
        "_first",
        F.coalesce(F.sum("_n").over(w_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_in_file"),
        F.coalesce(F.sum("_n").over(w_all.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_overall"),
        F.dense_rank().over(Window.orderBy("file")).alias("_rank"),
    )
    joined = raw.join(offsets, ["file", "block", "_pid"])
    local = F.col("_mono") - F.col("_first")
    return joined.select(
        "file",
        (F.col("_rank") - 1).alias("file_rank"),
        (F.col("_in_file") + local).alias("line_no"),
        (F.col("_overall") + local).alias("position"),
        "value",
    )
