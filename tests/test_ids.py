"""Positions, new ids and the lower median do not depend on how the data is split."""

import random

import pytest
from pyspark.sql import functions as F

from stockroom.operators.ids import assign_ids, lower_median, positions, running_totals


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_are_dense_and_ordered(spark, parts):
    keys = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "seq long").repartition(parts)
    got = {r["seq"]: r["position"] for r in positions(df, "seq", num_partitions=parts).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_assign_ids_start_above_high_water(spark):
    df = spark.createDataFrame([(s,) for s in [40, 10, 30, 20]], "seq long")
    got = {r["seq"]: r["new_id"] for r in assign_ids(df, 100).collect()}
    assert got == {10: 101, 20: 102, 30: 103, 40: 104}


@pytest.mark.parametrize("values,median", [([5], 5), ([1, 2], 1), ([3, 1, 2], 2), ([4, 1, 3, 2, 2], 2)])
def test_lower_median_of_distinct_values(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "log_id long")
    assert lower_median(df, "log_id") == median


def test_positions_and_totals_of_many_wide_rows(spark):
    rows = spark.range(0, 60_000, 1, 6).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("wide"), F.lit(2).alias("n"))
    placed = positions(rows, "k", "at")
    assert tuple(placed.agg(F.count_distinct("at"), F.min("at"), F.max("at")).first()) == (60_000, 1, 60_000)
    assert placed.where("wide is null").count() == 0
    summed = running_totals(rows, "k", "n", "before")
    assert tuple(summed.agg(F.count_distinct("before"), F.min("before"), F.max("before")).first()) == (60_000, 0, 119_998)
