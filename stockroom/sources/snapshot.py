"""Versioned snapshots of the stock tables, published through a manifest written last.

A version is a folder holding one Parquet folder per written table segment and a `_manifest`
folder. Each manifest row names a table segment: `replace` segments hold a whole table, `append`
segments add rows to the table's latest replace segment (or its base path), and `base` rows point at
tables that were not rewritten. A version without a manifest is incomplete and never read, so a
job that dies half way leaves no half-published state. Parquet cannot be updated in place, so every
write goes to a new folder; one writer is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockroom import schema as S
from stockroom.sources.tables import file_system, path_exists, table_path

MANIFEST_DIR = "_manifest"
MANIFEST_SCHEMA = "table_name string, path string, mode string, row_count bigint, high_water bigint, seq int"


@dataclass(frozen=True)
class Segment:
    table: str
    path: str
    mode: str  # 'replace', 'append' or 'base'
    row_count: int | None
    high_water: int | None


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def version_name(now: dt.datetime) -> str:
    """Folder name of the version saved at `now`; names sort in time order."""
    return "v" + now.strftime("%Y%m%dT%H%M%S%f")


def high_water_column(table: str) -> str:
    """The column whose largest value is the table's sequence high-water mark."""
    if table == "change_requests":
        return "seq"
    if table in S.TABLES:
        return S.TABLES[table].id_column
    return ""


def write_segment(df: DataFrame, path: str, table: str) -> Segment:
    """Write rows to a new Parquet folder; row count and high-water mark come from the same pass."""
    hw_col = high_water_column(table)
    obs = Observation(f"segment_{abs(hash(path))}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if hw_col and hw_col in df.columns:
        metrics.append(F.max(F.col(hw_col).cast("bigint")).alias("hw"))
    else:
        metrics.append(F.lit(None).cast("bigint").alias("hw"))
    df.observe(obs, *metrics).write.mode("errorifexists").parquet(path)
    m = obs.get
    return Segment(table, path, "replace", int(m["rows"]), None if m.get("hw") is None else int(m["hw"]))


def write_manifest(spark: SparkSession, version_dir: str, segments: list[Segment]) -> DataFrame:
    """Publish a version: its manifest is written last, as one small JSON file."""
    rows = [(s.table, s.path, s.mode, s.row_count, s.high_water, i) for i, s in enumerate(segments)]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    path = os.path.join(version_dir, MANIFEST_DIR)
    manifest.coalesce(1).write.mode("errorifexists").json(path)
    return read_manifest(spark, version_dir)


def read_manifest(spark: SparkSession, version_dir: str) -> DataFrame:
    """The manifest of a complete version; a version without one is refused."""
    path = os.path.join(version_dir, MANIFEST_DIR)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"version has no manifest and is incomplete: {version_dir}")
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def manifest_segments(spark: SparkSession, version_dir: str) -> list[Segment]:
    rows = read_manifest(spark, version_dir).orderBy("seq").collect()
    return [Segment(r["table_name"], r["path"], r["mode"], r["row_count"], r["high_water"]) for r in rows]


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the versions under `root` that have a manifest, oldest first."""
    return [
        v
        for v in list_subfolders(spark, root)
        if v.startswith("v") and path_exists(spark, os.path.join(root, v, MANIFEST_DIR, "_SUCCESS"))
    ]


def _schema_of(table: str):
    if table == "change_requests":
        return S.CHANGE_REQUESTS_SCHEMA
    return S.TABLES[table].schema if table in S.TABLES else None


def read_segments(spark: SparkSession, segments: list[Segment]) -> dict[str, DataFrame]:
    """Each table as its latest replace (or base) segment plus the append segments after it."""
    chosen: dict[str, list[str]] = {}
    for s in segments:
        if s.mode in ("replace", "base"):
            chosen[s.table] = [s.path]
        elif s.mode == "append":
            chosen.setdefault(s.table, []).append(s.path)
    out = {}
    for table, paths in chosen.items():
        schema = _schema_of(table)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        out[table] = reader.parquet(*paths)
    return out


def snapshot_export(db: Mapping[str, DataFrame], root: str, now: dt.datetime) -> DataFrame:
    """Save every table, as it is, under the version named by `now`, with its high-water mark.

    Returns the manifest: table_name, row_count and high_water per table.
    """
    spark = next(iter(db.values())).sparkSession
    version_dir = os.path.join(root, version_name(now))
    if path_exists(spark, version_dir):
        raise FileExistsError(f"version already exists: {version_dir}")
    segments = [write_segment(df, os.path.join(version_dir, name), name) for name, df in db.items()]
    manifest = write_manifest(spark, version_dir, segments)
    return manifest.select("table_name", "row_count", "high_water")


def snapshot_restore(
    spark: SparkSession, root: str, version: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables of a saved version (the newest complete one by default) and its manifest.

    A version without a manifest is refused, and never picked as the newest.
    """
    if version is None:
        versions = complete_versions(spark, root)
        if not versions:
            raise FileNotFoundError(f"no complete version under {root}")
        version = versions[-1]
    version_dir = os.path.join(root, version)
    segments = manifest_segments(spark, version_dir)
    return read_segments(spark, segments), read_manifest(spark, version_dir)


def base_segments(spark: SparkSession, root: str, tables: list[str]) -> list[Segment]:
    """Segments pointing at the tables of an input data folder, which are never rewritten."""
    return [Segment(t, table_path(spark, root, t), "base", None, None) for t in tables]


def publish_changes(
    spark: SparkSession,
    version_dir: str,
    base: list[Segment],
    replaced: Mapping[str, DataFrame] | None = None,
    appended: Mapping[str, DataFrame] | None = None,
    extra: Mapping[str, DataFrame] | None = None,
) -> dict[str, Segment]:
    """Write the changed tables, appended rows and job outputs, then the manifest, last.

    Returns the written segments by name so callers can read their outputs back.
    """
    written: dict[str, Segment] = {}
    segments = list(base)
    for name, df in (replaced or {}).items():
        seg = write_segment(df, os.path.join(version_dir, name), name)
        written[name] = seg
        segments.append(seg)
    for name, df in (appended or {}).items():
        seg = write_segment(df, os.path.join(version_dir, f"{name}__append"), name)
        seg = Segment(seg.table, seg.path, "append", seg.row_count, seg.high_water)
        written[f"{name}__append"] = seg
        segments.append(seg)
    for name, df in (extra or {}).items():
        seg = write_segment(df, os.path.join(version_dir, f"_{name}"), f"_{name}")
        written[name] = Segment(f"_{name}", seg.path, "output", seg.row_count, None)
        segments.append(written[name])
    write_manifest(spark, version_dir, segments)
    return written


def read_back(spark: SparkSession, segment: Segment) -> DataFrame:
    return spark.read.parquet(segment.path)

