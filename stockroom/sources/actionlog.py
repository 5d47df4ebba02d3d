"""The user action log: one text line per command, written and read back.

A line is `<login>: <action> table <target>, <body>, time <yyyy-MM-dd HH:mm:ss>;` with the body
`new item with values <pairs>` (insert), `item <conditions> new value <values>` (update) or
`deleted where <conditions>` (delete). Pairs are `field = value` joined by `, `; a value of an
optional '-' and digits is written bare, any other in single quotes with each ' doubled.
Reading matches whole pairs, so commas, '=' and spaces inside quoted values never split a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.matching import pairs_to_map
from stockroom.sources.textlines import numbered_lines

LINE = r"^(.*?): (\S+) table (\S+), (.*), time (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2});$"
PAIR = r"(\w+) = ('[^']*+(?:''[^']*+)*+'|-?[0-9]+)"
SEPARATOR = " new value "
BARE = r"^-?[0-9]+$"


def _pairs_text(pairs: Column) -> Column:
    """Non-empty pairs written as `field = value`, joined by ', ', in stored order."""
    given = F.filter(pairs, lambda p: p["value"].isNotNull() & (p["value"] != F.lit("")))

    def one(p):
        v = p["value"]
        quoted = F.concat(F.lit("'"), F.replace(v, F.lit("'"), F.lit("''")), F.lit("'"))
        return F.concat(p["field"], F.lit(" = "), F.when(v.rlike(BARE), v).otherwise(quoted))

    return F.array_join(F.transform(given, one), ", ")


def format_lines(requests: DataFrame) -> DataFrame:
    """seq and the action-log line of each request."""
    body = (
        F.when(F.col("action") == "insert", F.concat(F.lit("new item with values "), _pairs_text(F.col("assignments"))))
        .when(
            F.col("action") == "update",
            F.concat(F.lit("item "), _pairs_text(F.col("conditions")), F.lit(SEPARATOR), _pairs_text(F.col("assignments"))),
        )
        .when(F.col("action") == "delete", F.concat(F.lit("deleted where "), _pairs_text(F.col("conditions"))))
    )
    line = F.concat(
        F.col("login"),
        F.lit(": "),
        F.col("action"),
        F.lit(" table "),
        F.col("target"),
        F.lit(", "),
        body,
        F.lit(", time "),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss"),
        F.lit(";"),
    )
    return requests.select("seq", line.alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write lines as text part files whose name order is seq order."""
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines.repartitionByRange(n, "seq").sortWithinPartitions("seq").select("line").write.mode(mode).text(path)


def _unquote(text: Column) -> Column:
    """A pair's value as typed: quotes removed and '' read as ', bare values as written."""
    inner = F.regexp_replace(text, r"^'|'$", "")
    return F.when(text.startswith("'"), F.replace(inner, F.lit("''"), F.lit("'"))).otherwise(text)


def _token_pairs(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.regexp_extract(t, r"^(\w+) = ", 1).alias("field"),
            _unquote(F.regexp_extract(t, r"^\w+ = (.*)$", 1)).alias("value"),
        ),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (line_no, value) lines into login, action, target, condition and value maps, and time.

    A line that does not follow the grammar keeps its number with null fields.
    """
    ok = F.col("value").rlike(LINE)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract("value", LINE, i))

    staged = lines.select(
        "line_no",
        part(1).alias("login"),
        part(2).alias("action"),
        part(3).alias("target"),
        part(4).alias("_body"),
        part(5).try_cast("timestamp_ntz").alias("time"),
    )
    tokens = F.regexp_extract_all(F.col("_body"), F.lit(f"{PAIR}|({SEPARATOR})"), 0)
    cut = F.array_position(tokens, SEPARATOR).cast("int")
    size = F.size(tokens)
    before = F.when(cut > 0, F.slice(tokens, 1, cut - 1)).otherwise(tokens)
    after = F.when(cut > 0, F.slice(tokens, cut + 1, F.greatest(size - cut, F.lit(0)))).otherwise(F.array().cast("array<string>"))
    empty = F.array().cast("array<struct<field:string,value:string>>")
    conditions = (
        F.when(F.col("action") == "update", _token_pairs(before))
        .when(F.col("action") == "delete", _token_pairs(tokens))
        .otherwise(empty)
    )
    assignments = (
        F.when(F.col("action") == "update", _token_pairs(after))
        .when(F.col("action") == "insert", _token_pairs(tokens))
        .otherwise(empty)
    )
    return staged.select(
        "line_no",
        "login",
        "action",
        "target",
        F.when(F.col("_body").isNotNull(), pairs_to_map(conditions)).alias("conditions"),
        F.when(F.col("_body").isNotNull(), pairs_to_map(assignments)).alias("assignments"),
        "time",
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The action-log lines under `path`, numbered from 1 in file order, parsed."""
    lines = numbered_lines(spark, path).select((F.col("position") + 1).alias("line_no"), "value")
    return parse_lines(lines)
