"""Shared pieces of the write jobs: reading requests into conditions and values, audit rows.

A write returns the new tables, the audit rows (shaped like log_table) and one outcome row per
request; `plans` publishes them together as one version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schema as S
from stockroom.functions.images import timestamp_text
from stockroom.operators.ids import positions
from stockroom.session import materialize
from stockroom.operators.matching import conflicting, kind_of, normalized_pairs, pairs_to_map, unreadable


def table_kinds(table: str) -> dict[str, str]:
    return {f.name: kind_of(f.dataType) for f in S.TABLES[table].schema.fields}


def table_columns(table: str):
    return [(f.name, f.dataType) for f in S.TABLES[table].schema.fields]


def parse_requests(
    requests: DataFrame,
    kinds: Mapping[str, str],
    need_conditions: bool = True,
    need_values: bool = True,
    value_fields: list[str] | None = None,
    reject_bad_values: bool = True,
    keep_unreadable: bool = False,
    partner_quotes: bool = True,
) -> DataFrame:
    """seq, ts, login, conds and sets (field to canonical value maps) and a reason when rejected.

    Blank pairs are skipped. A request left without a condition (or value, when needed) is
    rejected as missing_required; one whose integer or decimal text cannot be read as bad_value;
    one naming a field the target lacks as bad_value. `never` marks a request that tests one field
    against two values and so matches nothing. With `value_fields`, other assigned fields are
    ignored; with `reject_bad_values` off, an unreadable value is ignored instead of rejected; with
    `keep_unreadable` it stays as typed, so that it differs from every stored value. Without
    `partner_quotes`, partner names compare exactly as typed.
    """
    nc = normalized_pairs(F.col("conditions"), kinds, partner_quotes)
    ns = normalized_pairs(F.col("assignments"), kinds, partner_quotes, keep_unreadable)
    known = F.array(*[F.lit(k) for k in kinds])
    unknown = F.exists(F.concat(nc, ns), lambda p: ~F.array_contains(known, p["field"]))
    bad = unreadable(nc) | unknown
    if reject_bad_values:
        bad = bad | unreadable(ns)
    kept = ns
    if value_fields is not None:
        wanted = F.array(*[F.lit(f) for f in value_fields])
        kept = F.filter(kept, lambda p: F.array_contains(wanted, p["field"]))
    if not reject_bad_values:
        kept = F.filter(kept, lambda p: p["value"].isNotNull())
    missing = F.lit(False)
    if need_conditions:
        missing = missing | (F.size(nc) == 0)
    if need_values:
        missing = missing | (F.size(ns) == 0)
    reason = F.when(missing, F.lit("missing_required")).when(bad, F.lit("bad_value"))
    # The pair expressions are costly to evaluate, and several joins read the result, so it is
    # computed once and checkpointed (requests are few next to the tables they change).
    return materialize(
        requests.select(
            "seq",
            "ts",
            "login",
            pairs_to_map(nc).alias("conds"),
            pairs_to_map(kept).alias("sets"),
            conflicting(nc).alias("never"),
            reason.alias("reason"),
        )
    )


def stage_audit(
    df: DataFrame,
    table: str,
    action: str,
    order: list[Column],
    old: Column | None,
    new: Column | None,
    time: Column,
) -> DataFrame:
    """Audit rows of `table` without log ids yet, with an `_order` struct that fixes their order.

    `old` and `new` are structs with the table's columns (or None for the missing image). Stage
    rows of several tables with `_order` structs of the same shape to number them together.
    """
    t = S.TABLES[table]
    cols = [(f.name, f.dataType) for f in t.schema.fields]

    def image(struct: Column | None) -> Column:
        if struct is None:
            return F.lit(None).cast("string")
        inner = [struct[c].alias(c) for c, _ in cols]
        return F.when(struct.isNotNull(), image_of(F.struct(*inner), cols))

    rec = (new if new is not None else old)[t.id_column]
    return df.select(
        F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]).alias("_order"),
        F.lit(table).alias("table_name"),
        F.lit(action).alias("action_type"),
        rec.cast("bigint").alias("record_id"),
        time.cast("timestamp_ntz").alias("action_time"),
        image(old).alias("old_values"),
        image(new).alias("new_values"),
    )


def number_audit(staged: DataFrame, start_log_id: int) -> DataFrame:
    """log_table rows numbered start_log_id + 1, + 2, ... in `_order` (which must be unique)."""
    numbered = positions(materialize(staged), "_order", "_k")
    return numbered.select(
        (F.lit(int(start_log_id)) + F.col("_k")).alias("log_id"),
        "table_name",
        "action_type",
        "record_id",
        "action_time",
        "old_values",
        "new_values",
    )


def audit_frame(
    df: DataFrame,
    table: str,
    action: str,
    start_log_id: int,
    order: list[Column],
    old: Column | None,
    new: Column | None,
    time: Column,
) -> DataFrame:
    """log_table rows for changed rows of one table, numbered from start_log_id + 1 in `order`."""
    return number_audit(stage_audit(df, table, action, order, old, new, time), start_log_id)


def with_copies(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows with a copy number 1..n for each stored copy, so equal rows stay apart."""
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))


def image_of(struct: Column, cols) -> Column:
    """Row image of a struct, with timestamps in the audit's text form."""
    fields = []
    for c, dtype in cols:
        v = struct[c]
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            v = timestamp_text(v)
        fields.append(v.alias(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def union_all(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        if f is None:
            continue
        out = f if out is None else out.unionByName(f)
    return out

