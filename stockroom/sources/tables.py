"""Reading the stock tables with their declared schemas, and table scans with projection."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stockroom import schema as S
from stockroom.session import keep_tasks_small

Db = Mapping[str, DataFrame]


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where table `name` lies under a data folder: `<root>/<name>.parquet`, else `<root>/<name>`.

    Either may be one file or a folder of files, in any store Spark can read.
    """
    flat = os.path.join(root, f"{name}.parquet")
    return flat if path_exists(spark, flat) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, never an inferred one."""
    if name.endswith("_requests"):
        schema = S.CHANGE_REQUESTS_SCHEMA
    elif name == "note_edits":
        schema = S.NOTE_EDITS_SCHEMA
    else:
        schema = S.TABLES[name].schema
    return spark.read.schema(schema).parquet(table_path(spark, root, name))


def load_db(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables (all eleven stock tables by default)."""
    keep_tasks_small(spark)
    wanted = list(names) if names is not None else list(S.TABLES)
    return {n: read_table(spark, root, n) for n in wanted}


def scan_table(db: Db, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Scan a table or view whole, optionally keeping only some columns.

    Rows are returned as stored, repeats and nulls included. Asking for a column the table lacks
    is an error rather than an empty result; `columns=None` keeps every column.
    """
    if table not in db:
        raise KeyError(f"unknown table or view: {table}")
    df = db[table]
    if columns is None:
        return df
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{table} has no column(s) {missing}")
    return df.select(*cols)
