"""Stock arithmetic over note lines: merged lines and net stock per part."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.views import warehouse_details_view

Db = Mapping[str, DataFrame]


def merge_line_quantities(lines: DataFrame, keys: tuple[str, ...] = ("invoiceid", "detailid")) -> DataFrame:
    """Sum the quantities of lines per (note, part), as repeated upserts would.

    A line for a stored pair adds its quantity, so the order of the inserts does not matter; adding
    a null gives null, so a pair with any null quantity ends null.
    """
    return lines.groupBy(*keys).agg(
        F.when(F.count("quantity") == F.count(F.lit(1)), F.sum(F.col("quantity").cast("bigint"))).alias("quantity")
    )


def upsert_invoice_lines(existing: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge new lines into stored ones: a known (note, part) adds to its quantity."""
    cols = ["invoiceid", "detailid", "quantity"]
    return merge_line_quantities(existing.select(*cols).unionByName(new_lines.select(*cols)))


def signed_line_quantities(db: Db) -> DataFrame:
    """Distinct lines joined to their note: +quantity for incoming notes, -quantity for outgoing."""
    lines = db["invoice_detail"].select("invoiceid", "detailid", "quantity").distinct()
    notes = db["invoice"].select("invoice_id", "type_invoice").distinct()
    joined = lines.join(notes, lines["invoiceid"] == notes["invoice_id"], "inner")
    q = F.col("quantity").cast("bigint")
    return joined.select(
        "detailid", F.when(F.col("type_invoice"), q).when(~F.col("type_invoice"), -q).alias("signed")
    )


def part_balances(db: Db) -> DataFrame:
    """detailid and net stock over counted lines (parts without a counted line are absent)."""
    return signed_line_quantities(db).groupBy("detailid").agg(F.sum("signed").alias("balance"))


def stock_balance(db: Db) -> DataFrame:
    """Net stock of each part in details: incoming minus outgoing quantities, whatever the status.

    The sum is partial (map-side) before the shuffle, so a part on a large share of the lines
    costs one row per task.
    """
    parts = db["details"].select("detail_id").filter(F.col("detail_id").isNotNull()).distinct()
    bal = part_balances(db)
    return parts.join(bal, parts["detail_id"] == bal["detailid"], "left").select(
        "detail_id", F.coalesce(F.col("balance"), F.lit(0).cast("bigint")).alias("balance")
    )


def stock_balance_with_location(db: Db) -> DataFrame:
    """Each stored part's net stock next to its site, room, rack and shelf numbers."""
    view = (
        warehouse_details_view(db)
        .select("detail_id", "warehouse_number", "room_number", "rack_number", "shelf_number", "type_detail")
        .distinct()
    )
    bal = part_balances(db)
    return view.join(bal, view["detail_id"] == bal["detailid"], "left").select(
        "detail_id",
        "warehouse_number",
        "room_number",
        "rack_number",
        "shelf_number",
        "type_detail",
        F.coalesce(F.col("balance"), F.lit(0).cast("bigint")).alias("balance"),
    )


def invoices_hidden_from_view(db: Db) -> DataFrame:
    """Notes the note view drops, with the reasons: no line with a known part, no assignment to a
    known employee, or an unknown partner."""
    notes = db["invoice"].select("invoice_id", "counteragentid").distinct()
    parts = db["details"].select(F.col("detail_id").alias("_d")).distinct()
    staff = db["employee"].select(F.col("employee_id").alias("_e")).distinct()
    partners = db["counteragent"].select(F.col("counteragent_id").alias("_c")).distinct()
    lined = (
        db["invoice_detail"].select("invoiceid", "detailid")
        .join(parts, F.col("detailid") == F.col("_d"), "left_semi")
        .select(F.col("invoiceid").alias("_li"))
        .distinct()
    )
    assigned = (
        db["invoice_employee"].select("invoiceid", "responsible")
        .join(staff, F.col("responsible") == F.col("_e"), "left_semi")
        .select(F.col("invoiceid").alias("_ai"))
        .distinct()
    )
    out = (
        notes.join(lined, notes["invoice_id"] == lined["_li"], "left")
        .join(assigned, notes["invoice_id"] == assigned["_ai"], "left")
        .join(partners, notes["counteragentid"] == partners["_c"], "left")
        .groupBy("invoice_id")
        .agg(
            F.max(F.col("_li").isNull().cast("int")).alias("_nl"),
            F.max(F.col("_ai").isNull().cast("int")).alias("_na"),
            F.min(F.col("_c").isNull().cast("int")).alias("_up"),
        )
    )
    out = out.select(
        "invoice_id",
        (F.col("_nl") == 1).alias("no_line"),
        (F.col("_na") == 1).alias("no_assignment"),
        (F.col("_up") == 1).alias("unknown_partner"),
    )
    return out.filter(F.col("no_line") | F.col("no_assignment") | F.col("unknown_partner"))


def quantities_per_note(db: Db) -> DataFrame:
    """One row per note and part on it: the note's date and flags, and its distinct lines' total."""
    totals = db["invoice_detail"].select("invoiceid", "detailid", "quantity").distinct().groupBy(
        "invoiceid", F.col("detailid").alias("detail_id")
    ).agg(F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("quantity"))
    notes = db["invoice"].select("invoice_id", "date_time", "type_invoice", "status").distinct()
    return totals.join(notes, totals["invoiceid"] == notes["invoice_id"], "inner").drop("invoiceid")


def with_running_total(rows: DataFrame, amount: str, total: str) -> DataFrame:
    """Each row with the sum of `amount` over its part's notes up to it, by (date_time, invoice_id).

    Whole days are summed first, so a part on a large share of all notes is never sorted in one
    task: a task sorts one part's days, or one part's notes of one day.
    """
    dated = rows.withColumn("_day", F.coalesce(F.to_date("date_time"), F.lit("0001-01-01").cast("date")))
    earlier = Window.partitionBy("detail_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("detail_id", "_day").agg(F.sum(amount).alias("_sum")).select(
        "detail_id", "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    today = Window.partitionBy("detail_id", "_day").orderBy("date_time", "invoice_id").rowsBetween(Window.unboundedPreceding, 0)
    return dated.join(days, ["detail_id", "_day"]).withColumn(total, F.col("_before") + F.sum(amount).over(today)).drop("_day", "_before")


def stock_ledger(db: Db) -> DataFrame:
    """Stock card of every part: each note that moved it, in time order, with the stock after it."""
    signed = F.when(F.col("type_invoice"), F.col("quantity")).when(~F.col("type_invoice"), -F.col("quantity")).otherwise(F.lit(0))
    moves = quantities_per_note(db).withColumn("moved", signed)
    return with_running_total(moves, "moved", "balance").select("detail_id", "invoice_id", "date_time", "moved", "balance")


def allocate_open_shipments(db: Db) -> DataFrame:
    """Share each part's stock among outgoing notes in progress, oldest first.

    Stock counts completed notes only, and is never below zero. Each note takes what earlier ones
    leave, up to its quantity; `missing` is what it lacks.
    """
    moves = quantities_per_note(db)
    stock = moves.filter("status").groupBy("detail_id").agg(
        F.sum(F.when(F.col("type_invoice"), F.col("quantity")).otherwise(-F.col("quantity"))).alias("_stock")
    )
    wanted = moves.filter(~F.col("type_invoice") & ~F.coalesce("status", F.lit(False)) & (F.col("quantity") > 0))
    queue = with_running_total(wanted, "quantity", "_asked").join(stock, "detail_id", "left")
    left = F.coalesce("_stock", F.lit(0)) - (F.col("_asked") - F.col("quantity"))
    covered = F.greatest(F.lit(0), F.least(left, "quantity"))
    return queue.select(
        "invoice_id", "detail_id", F.col("quantity").alias("wanted"), covered.alias("covered"), (F.col("quantity") - covered).alias("missing")
    )
