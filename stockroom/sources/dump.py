"""Plain-text database dumps: COPY blocks of tab-separated rows, written and read back.

A block is a line `COPY public.<table> (<columns>) FROM stdin;`, one line per row with
tab-separated fields, and a line `\\.`. Null is `\\N`, booleans are `t` and `f`, timestamps
`yyyy-MM-dd HH:mm:ss[.ffffff]`, and a backslash, tab, newline or carriage return inside text is
written `\\\\`, `\\t`, `\\n` or `\\r`. Other lines of a dump are ignored on import.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schema as S
from stockroom.session import materialize, ship_package

HEADER = r"^COPY public\.(\w+) \(([^)]*)\) FROM stdin;$"
END = "\\."
NULL = "\\N"
# A character that cannot occur in stored text, used while undoing escapes.
PLACEHOLDER = "\u0000"
PART_LINES = 1_000_000
# Marks of lines besides table names: outside all blocks, and not known within a split of a file.
OUTSIDE, UNSEEN = "", "?"
LINE_COLUMNS = {"file": "string", "start": "long", "at": "long", "mark": "string", "block": "string", "value": "string"}


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).otherwise(F.lit("f"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        fraction = F.date_format(c, "SSSSSS")
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        text = F.when(fraction == "000000", base).otherwise(F.concat(base, F.lit("."), fraction))
    elif isinstance(dtype, T.StringType):
        text = c
        for raw, esc in [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]:
            text = F.replace(text, F.lit(raw), F.lit(esc))
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL)).otherwise(text)


def dump_lines(db: Mapping[str, DataFrame]) -> DataFrame:
    """The dump's lines with an ordering key (block, part, row): header, rows, terminator."""
    out = None
    for block, (name, df) in enumerate(db.items()):
        fields = S.TABLES[name].schema.fields
        spark = df.sparkSession
        header = f"COPY public.{name} ({', '.join(f.name for f in fields)}) FROM stdin;"
        rows = df.select(
            F.lit(block).alias("block"),
            F.lit(1).alias("part"),
            F.concat_ws("\t", *[_field_text(F.col(f.name), f.dataType) for f in fields]).alias("value"),
        )
        edges = spark.createDataFrame([(block, 0, header), (block, 2, END)], "block int, part int, value string")
        part = edges.unionByName(rows)
        out = part if out is None else out.unionByName(part)
    return out


def write_dump(db: Mapping[str, DataFrame], path: str) -> None:
    """Write a dump of the tables as ordered text part files under `path`.

    Lines are range-partitioned by (block, part, value) and sorted within partitions, so reading
    the part files in name order gives each block's header, rows and terminator in order. The number of
    partitions grows with the lines, so that no task has many more than PART_LINES to sort.
    """
    lines = dump_lines(db)
    n = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // PART_LINES + 1)
    ordered = lines.repartitionByRange(n, "block", "part", "value").sortWithinPartitions("block", "part", "value")
    ordered.select("value").write.mode("errorifexists").text(path)


def _unescape(c: Column) -> Column:
    text = F.replace(c, F.lit("\\\\"), F.lit(PLACEHOLDER))
    for esc, raw in [("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")]:
        text = F.replace(text, F.lit(esc), F.lit(raw))
    return F.replace(text, F.lit(PLACEHOLDER), F.lit("\\"))


def _typed(text: Column, dtype: T.DataType) -> Column:
    value = F.when(text != F.lit(NULL), text)
    if isinstance(dtype, T.BooleanType):
        return F.when(value == "t", F.lit(True)).when(value == "f", F.lit(False))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return value.try_cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return _unescape(value)
    return value.try_cast(dtype)


def _carry_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every line the last block mark at or before it in its split of a file, or UNSEEN before the first."""
    split, mark = None, UNSEEN
    for batch in batches:
        if not batch.num_rows:
            continue
        splits = pa.concat_arrays([pa.array([split], pa.string()), batch.column("split")])
        begun = pc.fill_null(pc.not_equal(splits[1:], splits[:-1]), True)
        marks = pc.if_else(begun, pc.fill_null(batch.column("mark"), UNSEEN), batch.column("mark"))
        carried = pc.fill_null_forward(pa.concat_arrays([pa.array([mark]), marks]))[1:]
        split, mark = splits[-1].as_py(), carried[-1].as_py()
        columns = [carried if name == "block" else batch.column(name) for name in LINE_COLUMNS]
        yield pa.RecordBatch.from_arrays(columns, list(LINE_COLUMNS))


def block_lines(spark: SparkSession, path: str) -> DataFrame:
    """table_name and value of every row line of a dump's COPY blocks, from one pass over its text.

    Each task carries the last header or terminator forward over its lines. Lines at the start of a
    split belong to the block that was open at the end of the splits before it, of which one row each
    is kept. Files follow each other by name. A block without a terminator ends with the next header.
    """
    ship_package(spark)
    header = F.regexp_extract("value", HEADER, 1)
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.when(F.col("value") == F.lit(END), F.lit(OUTSIDE)).when(header != "", header).alias("mark"),
        "value",
    )
    marked = raw.withColumn("split", F.concat_ws(":", "start", "file")).withColumn("block", F.lit(UNSEEN))
    lines = materialize(marked.mapInArrow(_carry_blocks, ", ".join(map(" ".join, LINE_COLUMNS.items()))))
    last = lines.groupBy("file", "start").agg(F.max("at").alias("at"))  # a row per split, and no sorting of the lines
    ends = lines.select("at", F.col("block").alias("last")).join(F.broadcast(last), "at")
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.when(F.col("last") != UNSEEN, F.col("last"))
    opened = ends.select("file", "start", F.last(seen, ignorenulls=True).over(before).alias("opened"))
    block = F.when(F.col("block") == UNSEEN, F.col("opened")).otherwise(F.col("block"))
    rows = lines.filter("mark is null").join(F.broadcast(opened), ["file", "start"])
    return rows.select(block.alias("table_name"), "value").filter(F.col("table_name") != OUTSIDE)


def import_dump(spark: SparkSession, path: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Each COPY block of a dump as a typed table with its declared schema.

    The text is read once for all tables; the fields of a block's lines are split on tabs and typed.
    Lines outside the blocks are ignored.
    """
    data = block_lines(spark, path)
    out = {}
    for name in tables or list(S.TABLES):
        fields = S.TABLES[name].schema.fields
        parts = F.split(F.col("value"), "\t", -1)
        block = data.filter(F.col("table_name") == F.lit(name))
        out[name] = block.select(*[_typed(F.get(parts, i), f.dataType).alias(f.name) for i, f in enumerate(fields)])
    return out
