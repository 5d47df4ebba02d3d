"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import ship_package

# ASCII white space; every other character, non-breaking and wide spaces included, is part of a word.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, by a path that only Spark has to understand."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def send_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Prepare a session for Python functions over texts: ship the package, keep batches of rows small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def keep_names(df: DataFrame, *outputs: str) -> list[str]:
    """The input columns an operator passes on: all but those its own outputs replace."""
    own = {x.lower() for x in outputs}
    return [c for c in df.columns if c.lower() not in own]
