"""The two read views: parts with their location numbers, and goods notes with lines and staff.

Both are plain inner equi-joins. Join sizes are left to Catalyst and AQE: a side is broadcast only
when its measured size is under spark.sql.autoBroadcastJoinThreshold, otherwise the join shuffles
on its key, and AQE splits skewed partitions (one hot part or employee can hold a large share of
the lines or assignments).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.flags import flag_label

Db = Mapping[str, DataFrame]

PARTS_VIEW_COLUMNS = [
    "warehouse_number",
    "room_number",
    "rack_number",
    "shelf_number",
    "type_detail",
    "weight",
    "detail_id",
]

NOTE_VIEW_COLUMNS = [
    "invoice_id",
    "counteragent_name",
    "date_time",
    "type_invoice_text",
    "status_text",
    "type_detail",
    "quantity",
    "responsible_last_name",
    "responsible_first_name",
    "responsible_patronymic",
    "responsible_id",
    "status_bool",
    "type_invoice_bool",
]


def location_paths(db: Db) -> DataFrame:
    """One row per shelf whose rack, room and site all exist: the ids and numbers of its path."""
    wh = db["warehouse"].select("warehouse_id", "warehouse_number")
    room = db["room"].select("room_id", "warehouseid", "room_number")
    rack = db["rack"].select("rack_id", "roomid", "rack_number")
    shelf = db["shelf"].select("shelf_id", "rackid", "shelf_number")
    return (
        shelf.join(rack, shelf["rackid"] == rack["rack_id"], "inner")
        .join(room, rack["roomid"] == room["room_id"], "inner")
        .join(wh, room["warehouseid"] == wh["warehouse_id"], "inner")
        .select(
            "shelf_id",
            "rack_id",
            "room_id",
            "warehouse_id",
            "warehouse_number",
            "room_number",
            "rack_number",
            "shelf_number",
        )
    )


def warehouse_details_view(db: Db, with_ids: bool = False) -> DataFrame:
    """Every part with the numbers of its site, room, rack and shelf.

    Parts whose chain breaks are absent, empty locations do not appear and repeated rows repeat.
    With `with_ids`, the location ids are kept as well (for writes through the view).
    """
    parts = db["details"].select("detail_id", "shelfid", "weight", "type_detail")
    joined = parts.join(location_paths(db), parts["shelfid"] == F.col("shelf_id"), "inner")
    cols = list(PARTS_VIEW_COLUMNS)
    if with_ids:
        cols += ["shelf_id", "rack_id", "room_id", "warehouse_id"]
    return joined.select(*cols)


def lines_with_parts(db: Db) -> DataFrame:
    lines = db["invoice_detail"].select("invoiceid", "detailid", "quantity")
    parts = db["details"].select("detail_id", "type_detail")
    return lines.join(parts, lines["detailid"] == parts["detail_id"], "inner")


def assignments_with_staff(db: Db) -> DataFrame:
    assign = db["invoice_employee"].select(F.col("invoiceid").alias("a_invoiceid"), "responsible")
    staff = db["employee"].select(
        F.col("employee_id").alias("responsible_id"),
        F.col("last_name").alias("responsible_last_name"),
        F.col("first_name").alias("responsible_first_name"),
        F.col("patronymic").alias("responsible_patronymic"),
    )
    return assign.join(staff, assign["responsible"] == staff["responsible_id"], "inner")


def invoice_details_view(db: Db, keep_part_id: bool = False) -> DataFrame:
    """Goods notes with partner, labels, each line's part and quantity, and each responsible employee.

    One row per line x assignment of a note; notes without a line, an assignment or a known
    partner vanish. Never sum quantities over this view: each line repeats per assignment.
    With `keep_part_id`, the line's part id is kept as `detailid` (for writes that act on parts).
    """
    inv = db["invoice"].select("invoice_id", "counteragentid", "date_time", "type_invoice", "status")
    partner = db["counteragent"].select("counteragent_id", "counteragent_name")
    header = inv.join(partner, inv["counteragentid"] == partner["counteragent_id"], "inner")
    lines = lines_with_parts(db)
    staff = assignments_with_staff(db)
    joined = header.join(lines, header["invoice_id"] == lines["invoiceid"], "inner").join(
        staff, F.col("invoice_id") == staff["a_invoiceid"], "inner"
    )
    return joined.select(
        "invoice_id",
        "counteragent_name",
        "date_time",
        flag_label("type_invoice", "type").alias("type_invoice_text"),
        flag_label("status", "status").alias("status_text"),
        "type_detail",
        "quantity",
        "responsible_last_name",
        "responsible_first_name",
        "responsible_patronymic",
        "responsible_id",
        F.col("status").alias("status_bool"),
        F.col("type_invoice").alias("type_invoice_bool"),
        *(["detailid"] if keep_part_id else []),
    )


def invoice_view_variant(db: Db, style: str = "ids") -> DataFrame:
    """Earlier shapes of the note view.

    'ids': raw ids and boolean flags with no partner join, so notes with an unknown partner stay;
    the part must exist but none of its columns is shown.
    'flags': the current view with boolean flags in place of the labels.
    'lower': the current view with lower-case labels.
    """
    if style == "ids":
        inv = db["invoice"].select("invoice_id", "counteragentid", "date_time", "type_invoice", "status")
        lines = lines_with_parts(db).select("invoiceid", "detailid", "quantity")
        staff = assignments_with_staff(db)
        joined = inv.join(lines, inv["invoice_id"] == lines["invoiceid"], "inner").join(
            staff, F.col("invoice_id") == staff["a_invoiceid"], "inner"
        )
        return joined.select(
            "invoice_id",
            "counteragentid",
            "date_time",
            "type_invoice",
            "status",
            "detailid",
            "quantity",
            "responsible_last_name",
            "responsible_first_name",
            "responsible_patronymic",
        )
    view = invoice_details_view(db)
    if style == "flags":
        return view.select(
            "invoice_id",
            "counteragent_name",
            "date_time",
            F.col("type_invoice_bool").alias("type_invoice"),
            F.col("status_bool").alias("status"),
            *NOTE_VIEW_COLUMNS[5:11],
        )
    if style == "lower":
        return view.withColumn("type_invoice_text", F.lower("type_invoice_text")).withColumn(
            "status_text", F.lower("status_text")
        )
    raise ValueError(f"unknown view style: {style}")
