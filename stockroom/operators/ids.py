"""Stable, gap-free positions and new ids without a single-task global window.

`monotonically_increasing_id` depends on partitioning and a global `row_number` runs in one
task. Instead rows are range-partitioned by the ordering key, numbered within each partition,
and shifted by the row counts of the partitions before them (a table of one row per partition).
The partitioned rows are written before they are counted: Spark draws the bounds of a range partition
from a sample, so reading the same rows twice could split them in two different ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize


def positions(df: DataFrame, order_col: str, out: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in rising `order_col` (which must be unique)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), "_pid", "left")
    return joined.withColumn(out, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).drop(
        "_pid", "_local", "_off"
    )


def running_totals(df: DataFrame, order_col: str, size_col: str, out: str) -> DataFrame:
    """Add the sum of size_col over all rows before each one in rising `order_col` (which must be unique)."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(df.repartitionByRange(n, F.col(order_col)).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").agg(F.sum(size_col).alias("_sum")).select("_pid", F.sum("_sum").over(before).alias("_off"))
    within = F.sum(size_col).over(Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    summed = tagged.withColumn("_in", within).join(F.broadcast(offsets), "_pid", "left")  # one row per partition
    return summed.withColumn(out, F.coalesce("_off", F.lit(0)) + F.coalesce("_in", F.lit(0))).drop("_pid", "_off", "_in")


def high_water(df: DataFrame, col: str) -> int:
    """Largest value of an id column, 0 for an empty table."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(requests: DataFrame, start: int, order_col: str = "seq", out: str = "new_id") -> DataFrame:
    """Give each row the id start + k, where k is its position in rising `order_col`.

    Ids rise with the order, never reuse an id at or below `start`, and do not depend on how the
    data is split.
    """
    return positions(requests, order_col, "_k").withColumn(out, F.lit(int(start)) + F.col("_k")).drop("_k")


def lower_median(values: DataFrame, col: str) -> int | None:
    """The lower median of the distinct values of a column, found without collecting them."""
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    n = distinct.count()
    if n == 0:
        return None
    k = (n + 1) // 2
    row = positions(distinct, col, "_p").filter(F.col("_p") == k).select(col).first()
    return int(row[0])
