"""Writes on goods notes: headers, lines and assignments, directly and through the note view.

Sequential rules become set rules where the semantics allow:

* Deletes. View rows only vanish (whole notes go), so each note goes with the first request that
  matches it. With part purging, a part goes with the request that deletes the last note naming
  it, if that request matched a row with that part.
* Header upserts. The last request for an id wins; whether a request overwrites or inserts
  depends only on whether its id is stored or was supplied by an earlier request.
* Status-only edits. A request's previous status is that of the previous accepted request for
  the same note (a lag window per note), else the stored status.
* Flag edits through the view can be refused depending on the current labels of any note they
  match. Notes that fare alike under every request fold these together in seq order, given the refused
  ones; that repeats until the refused requests stay the same.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schema as S
from stockroom.functions import flags
from stockroom.functions.datetime import parse_datetime
from stockroom.functions.requests import first_value, supplied_pairs
from stockroom.functions.text import is_supplied, partner_name
from stockroom.functions.values import parse_int, parse_long
from stockroom.operators.folds import fold_groups
from stockroom.operators.ids import assign_ids, high_water, positions, running_totals
from stockroom.operators.lookups import EMPLOYEE_NAME_FIELDS, lowest_id_by
from stockroom.operators.matching import canonical_column, match_rows, tests_key
from stockroom.operators.views import assignments_with_staff, invoice_details_view, lines_with_parts
from stockroom.operators.writes import image_of, number_audit, parse_requests, stage_audit, table_columns, union_all, with_copies
from stockroom.session import materialize

Db = Mapping[str, DataFrame]

NOTE_KINDS = {
    "invoice_id": "long",
    "counteragent_name": "string",
    "date_time": "text",
    "type_invoice_text": "string",
    "status_text": "string",
    "type_detail": "string",
    "quantity": "int",
    "responsible_last_name": "string",
    "responsible_first_name": "string",
    "responsible_patronymic": "string",
    "responsible_id": "long",
    "status_bool": "boolean",
    "type_invoice_bool": "boolean",
}
NOTE_COLS = S.INVOICE.columns
NOTE_KEYS = {"invoice": "invoice_id", "invoice_detail": "invoiceid", "invoice_employee": "invoiceid"}
STAFF_FIELDS = ["responsible_last_name", "responsible_first_name", "responsible_patronymic", "responsible_id"]
TABLE_RANK = {"invoice": 0, "invoice_detail": 1, "invoice_employee": 2, "details": 3}


def _row(table: str, prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in S.TABLES[table].columns])


def _stage_removed(table: str, rows: DataFrame) -> DataFrame:
    """DELETE audit rows for removed stored rows (each copy), `rows` carrying the remover `by`."""
    cols = S.TABLES[table].columns
    copies = with_copies(rows.select(*cols, "by"), [*cols, "by"])
    return stage_audit(
        copies,
        table,
        "DELETE",
        [F.col("by.seq"), F.lit(TABLE_RANK[table]), F.to_json(F.struct(*cols)), F.col("_copy")],
        F.struct(*cols),
        None,
        F.col("by.ts"),
    )


# ---------------------------------------------------------------------------------------------
# Status-only edits


def status_only_changes(db: Db, requests: DataFrame, start_log_id: int) -> dict[str, DataFrame]:
    """Change only note statuses, rejecting any other edit and skipping an unchanged status.

    A blank note id cannot be read, so it is a bad value.
    """
    note_text = first_value("conditions", "invoice_id")
    note = parse_long(note_text)
    values = supplied_pairs("assignments")
    others = F.exists(values, lambda p: p["field"] != F.lit("status"))
    status_text = F.get(F.filter(values, lambda p: p["field"] == F.lit("status")), 0)["value"]
    status = flags.parse_boolean(status_text)
    reason = (
        F.when(others, F.lit("field_not_editable"))
        .when(note.isNull() | (status_text.isNotNull() & status.isNull()), F.lit("bad_value"))
        .when(status_text.isNull(), F.lit("missing_required"))
    )
    req = requests.select("seq", "ts", note.alias("note"), status.alias("status"), reason.alias("reason"))
    ok = req.filter(F.col("reason").isNull())
    stored = db["invoice"].select(*[F.col(c).alias(f"s_{c}") for c in NOTE_COLS]).dropDuplicates(["s_invoice_id"])
    joined = ok.join(stored, ok["note"] == stored["s_invoice_id"], "left")
    w = Window.partitionBy("note").orderBy("seq")
    prev = F.when(F.row_number().over(w) == 1, F.col("s_status")).otherwise(F.lag("status", 1).over(w))
    steps = materialize(joined.withColumn("prev", prev))
    exists = F.col("s_invoice_id").isNotNull()
    changed = exists & ~F.col("prev").eqNullSafe(F.col("status"))
    steps = steps.withColumn("changed", changed)
    outcomes = req.join(steps.select("seq", "changed"), "seq", "left").select(
        "seq",
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("changed"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
        .alias("outcome"),
        F.when(F.col("reason").isNull(), F.col("status")).alias("status"),
    )
    last = steps.filter(exists).groupBy("note").agg(F.max_by("status", "seq").alias("_final"))
    inv = db["invoice"]
    table = inv.join(last, inv["invoice_id"] == last["note"], "left").select(
        *[
            (F.when(F.col("note").isNotNull(), F.col("_final")).otherwise(F.col("status")) if c == "status" else F.col(c)).alias(c)
            for c in NOTE_COLS
        ]
    )
    before = F.struct(*[(F.col("prev") if c == "status" else F.col(f"s_{c}")).alias(c) for c in NOTE_COLS])
    after = F.struct(*[(F.col("status") if c == "status" else F.col(f"s_{c}")).alias(c) for c in NOTE_COLS])
    audit = number_audit(
        stage_audit(steps.filter(F.col("changed")), "invoice", "UPDATE", [F.col("seq")], before, after, F.col("ts")),
        start_log_id,
    )
    return {"table": table, "audit": audit, "outcomes": outcomes}


# ---------------------------------------------------------------------------------------------
# Deletes through the note view


def requested_view(db: Db, requests: DataFrame, map_col: str = "conds", keep_part_id: bool = False) -> DataFrame:
    """The rows of the note view that `requests` can match, written out.

    Each request first looks for notes by its conditions on one side of the view: the header, the
    partner, the staff or the lines. Only these notes are then joined over all six tables. A request
    that tests nothing but labels may match any note, so with one the whole view is needed.
    """
    sides = {
        "header": (["invoice_id", "date_time"], lambda: db["invoice"]),
        "partner": (["counteragent_name"], lambda: db["invoice"].join(db["counteragent"], F.col("counteragentid") == F.col("counteragent_id"))),
        "staff": (STAFF_FIELDS, lambda: assignments_with_staff(db).withColumnRenamed("a_invoiceid", "invoice_id")),
        "lines": (["type_detail", "quantity"], lambda: lines_with_parts(db).withColumnRenamed("invoiceid", "invoice_id")),
    }
    tested = F.map_keys(map_col)
    side = F.coalesce(*[F.when(F.arrays_overlap(tested, F.array(*map(F.lit, fields))), F.lit(name)) for name, (fields, _) in sides.items()])
    known = (F.size(tested) > 0) & F.forall(tested, lambda k: k.isin(list(NOTE_KINDS)))  # others match nothing
    keyed = requests.filter(known).select(side.alias("side"), F.col(map_col).alias("tests"))
    present = {r["side"] for r in keyed.select("side").distinct().collect()}
    if None in present:
        return materialize(invoice_details_view(db, keep_part_id))
    found = [db["invoice"].select("invoice_id").limit(0)]
    for name in sorted(present):
        fields, rows = sides[name]
        own = F.map_filter("tests", lambda k, _: k.isin(fields)).alias("tests")
        wanted = keyed.filter(F.col("side") == name).select(own).withColumn("pairs", F.map_entries("tests")).dropDuplicates(["pairs"])
        found.append(match_rows(rows().select("invoice_id", *[f for f in fields if f != "invoice_id"]), wanted, "tests", NOTE_KINDS, []).select("invoice_id"))
    notes = materialize(union_all(found).distinct())
    cut = {t: db[t].join(notes.withColumnRenamed("invoice_id", k), k, "left_semi") for t, k in NOTE_KEYS.items()}
    return materialize(invoice_details_view({**db, **cut}, keep_part_id))


def delete_notes(db: Db, requests: DataFrame, start_log_id: int, purge_parts: bool = False) -> dict[str, DataFrame]:
    """Delete whole notes (header, lines, assignments) when any of their view rows matches.

    With `purge_parts`, a matched row's part is deleted too unless a remaining line still names it.
    """
    parsed = parse_requests(requests, NOTE_KINDS, need_conditions=True, need_values=False, partner_quotes=False)
    # of requests with the same conditions, only the first finds anything to delete
    first = parsed.filter(F.col("reason").isNull() & ~F.col("never")).groupBy(tests_key("conds").alias("tests")).agg(
        F.min(F.struct("seq", "ts")).alias("by"), F.any_value("conds").alias("conds")
    )
    usable = materialize(first.select("by.*", "conds"))
    view = requested_view(db, usable, keep_part_id=purge_parts)
    keep = ["seq", "ts", "invoice_id"] + (["detailid"] if purge_parts else [])
    matched = materialize(match_rows(view, usable, "conds", NOTE_KINDS, ["seq", "ts"]).select(*keep))
    note_by = materialize(matched.groupBy("invoice_id").agg(F.min_by(F.struct("seq", "ts"), "seq").alias("by")))
    victims = note_by.select(F.col("invoice_id").alias("_k"), "by")
    tables: dict[str, DataFrame] = {}
    staged = []
    removed_counts = []
    for table, key in [("invoice", "invoice_id"), ("invoice_detail", "invoiceid"), ("invoice_employee", "invoiceid")]:
        t = db[table]
        tables[table] = t.join(victims, t[key] == victims["_k"], "left_anti")
        gone = t.join(victims, t[key] == victims["_k"], "inner")
        staged.append(_stage_removed(table, gone))
        removed_counts.append((table, gone.groupBy(F.col("by.seq").alias("seq")).agg(F.count(F.lit(1)).alias(table))))
    counts = note_by.groupBy(F.col("by.seq").alias("seq")).agg(F.count_distinct("invoice_id").alias("invoices"))
    for table, c in removed_counts[1:]:
        counts = counts.join(c, "seq", "full_outer")
    if purge_parts:
        line_notes = db["invoice_detail"].select("detailid", "invoiceid").filter(F.col("detailid").isNotNull())
        fate = line_notes.join(note_by, line_notes["invoiceid"] == note_by["invoice_id"], "left")
        last = fate.groupBy("detailid").agg(
            F.max(F.col("by").isNull().cast("int")).alias("_kept"), F.max_by("by", "by.seq").alias("by")
        ).filter(F.col("_kept") == 0)
        own = matched.join(note_by, "invoice_id").filter(F.col("by.seq") == F.col("seq")).select(
            "detailid", F.col("seq").alias("_q")
        ).distinct()
        purged = materialize(last.join(own, (last["detailid"] == own["detailid"]) & (F.col("by.seq") == F.col("_q")), "left_semi"))
        d = db["details"]
        pv = purged.select(F.col("detailid").alias("_p"), "by")
        tables["details"] = d.join(pv, d["detail_id"] == pv["_p"], "left_anti")
        staged.append(_stage_removed("details", d.join(pv, d["detail_id"] == pv["_p"], "inner")))
        counts = counts.join(
            purged.groupBy(F.col("by.seq").alias("seq")).agg(F.count_distinct("detailid").alias("parts")), "seq", "full_outer"
        )
    zero = F.lit(0).cast("bigint")
    joined = parsed.select("seq", "reason").join(counts, "seq", "left")
    rejected = F.col("reason").isNotNull()
    names = ["invoices", "parts"] if purge_parts else ["invoices", "lines", "assignments"]
    source = {"invoices": "invoices", "lines": "invoice_detail", "assignments": "invoice_employee", "parts": "parts"}
    outcomes = joined.select(
        "seq",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("deleted")).alias("outcome"),
        *[F.when(rejected, zero).otherwise(F.coalesce(F.col(source[n]), zero)).cast("bigint").alias(n) for n in names],
    )
    audit = number_audit(union_all(staged), start_log_id)
    return {"tables": tables, "audit": audit, "rejects": joined.filter(rejected).select("seq", "reason"), "outcomes": outcomes}


# ---------------------------------------------------------------------------------------------
# Note inserts through the view: resolve, then merge header, line and assignment


def note_insert_fields(db: Db, requests: DataFrame, blank_is_trimmed: bool = True) -> DataFrame:
    """Typed fields of note insert requests with the partner, part and employee they name."""
    a = "assignments"
    raw = {
        f: first_value(a, f)
        for f in ["invoice_id", "counteragent_name", "date_time", "type_detail", "quantity", *EMPLOYEE_NAME_FIELDS.values()]
    }
    req = requests.select(
        "seq",
        "ts",
        F.when(is_supplied(raw["invoice_id"]), raw["invoice_id"]).alias("_id_text"),
        F.when(is_supplied(raw["counteragent_name"]), partner_name(raw["counteragent_name"])).alias("_name"),
        F.when(is_supplied(raw["date_time"]), raw["date_time"]).alias("_date_text"),
        F.when(is_supplied(raw["type_detail"]), raw["type_detail"]).alias("_type"),
        F.when(is_supplied(raw["quantity"]), raw["quantity"]).alias("_qty_text"),
        *[F.when(is_supplied(raw[f]), raw[f]).alias(f"_{c}") for c, f in EMPLOYEE_NAME_FIELDS.items()],
        flags.resolve_flag(first_value(a, "type_invoice_text"), first_value(a, "type_invoice_bool"), "type", blank_is_trimmed).alias("type_invoice"),
        flags.resolve_flag(first_value(a, "status_text"), first_value(a, "status_bool"), "status", blank_is_trimmed).alias("status"),
    ).withColumns(
        {
            "supplied_id": parse_long(F.col("_id_text")),
            "date_time": parse_datetime(F.col("_date_text")),
            "quantity": parse_int(F.col("_qty_text")),
        }
    )
    partners = lowest_id_by(db["counteragent"], ["counteragent_name"], "counteragent_id").withColumnRenamed("counteragent_name", "_pn")
    parts = lowest_id_by(db["details"], ["type_detail"], "detail_id").withColumnRenamed("type_detail", "_pt")
    staff = lowest_id_by(db["employee"], list(EMPLOYEE_NAME_FIELDS), "employee_id").withColumnsRenamed({c: f"_e_{c}" for c in EMPLOYEE_NAME_FIELDS})
    out = req.join(partners, req["_name"] == partners["_pn"], "left").join(parts, req["_type"] == parts["_pt"], "left")
    cond = None
    for c in EMPLOYEE_NAME_FIELDS:
        part = out[f"_{c}"] == staff[f"_e_{c}"]
        cond = part if cond is None else cond & part
    return out.join(staff, cond, "left")


def header_actions(fields: DataFrame, stored: DataFrame) -> DataFrame:
    """For kept insert requests: the note id each writes and whether it overwrites, inserts or makes a new note.

    New notes take ids above every stored id and every id the batch supplies, in seq order.
    """
    ids = stored.select(F.col("invoice_id").alias("_sid")).distinct()
    with_id = fields.filter(F.col("supplied_id").isNotNull())
    w = Window.partitionBy("supplied_id").orderBy("seq")
    marked = with_id.join(ids, with_id["supplied_id"] == ids["_sid"], "left").withColumn(
        "action",
        F.when(F.col("_sid").isNotNull() | (F.row_number().over(w) > 1), F.lit("overwritten")).otherwise(F.lit("inserted")),
    ).drop("_sid")
    top = max(high_water(stored, "invoice_id"), high_water(with_id, "supplied_id"))
    fresh = assign_ids(fields.filter(F.col("supplied_id").isNull()), top, "seq", "_new_id").withColumn("action", F.lit("new"))
    return marked.withColumn("note_id", F.col("supplied_id")).unionByName(
        fresh.withColumn("note_id", F.col("_new_id")).drop("_new_id"), allowMissingColumns=True
    )


def merged_headers(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """Stored headers with each written id set to its last request's fields, plus new notes."""
    last = actions.groupBy("note_id").agg(
        F.max_by(F.struct("counteragent_id", "date_time", "type_invoice", "status"), "seq").alias("h")
    )
    kept = stored.join(last, stored["invoice_id"] == last["note_id"], "left_anti")
    written = last.select(
        F.col("note_id").alias("invoice_id"),
        F.col("h.counteragent_id").alias("counteragentid"),
        F.col("h.date_time").alias("date_time"),
        F.col("h.type_invoice").alias("type_invoice"),
        F.col("h.status").alias("status"),
    )
    return kept.select(*NOTE_COLS).unionByName(written)


def header_upserts(db: Db, requests: DataFrame) -> dict[str, DataFrame]:
    """Merge note headers from insert requests whose partner resolves and date reads."""
    fields = note_insert_fields(db, requests, blank_is_trimmed=False)
    kept = fields.filter(
        F.col("counteragent_id").isNotNull()
        & F.col("date_time").isNotNull()
        & (F.col("_id_text").isNull() | F.col("supplied_id").isNotNull())
    )
    actions = materialize(header_actions(kept, db["invoice"]))
    outcomes = actions.select(
        "seq",
        F.when(F.col("action") == "new", F.lit(None).cast("bigint")).otherwise(F.col("note_id")).alias("invoice_id"),
        "action",
        F.col("counteragent_id").alias("counteragentid"),
        "date_time",
        "type_invoice",
        "status",
    )
    return {"table": merged_headers(db["invoice"], actions), "outcomes": outcomes}


def responsible_assignments(db: Db, requests: DataFrame, start_log_id: int) -> dict[str, DataFrame]:
    """Add the responsible employee of note insert requests to existing notes, unless assigned."""
    fields = note_insert_fields(db, requests)
    notes = db["invoice"].select(F.col("invoice_id").alias("_n")).distinct()
    asked = fields.filter(F.col("employee_id").isNotNull()).join(notes, F.col("supplied_id") == F.col("_n"), "inner")
    added = _new_assignments(db, asked.select("seq", "ts", F.col("supplied_id").alias("note_id"), "employee_id"))
    audit = number_audit(
        stage_audit(added, "invoice_employee", "INSERT", [F.col("_seq"), F.col("invoiceid"), F.col("responsible")], None, _row("invoice_employee"), F.col("when_granted")),
        start_log_id,
    )
    return {"appended": added.select(*S.INVOICE_EMPLOYEE.columns), "audit": audit}


def _new_assignments(db: Db, asks: DataFrame) -> DataFrame:
    """(note, employee) pairs not yet assigned, each added by its first request, granted by itself."""
    present = db["invoice_employee"].select(F.col("invoiceid").alias("_i"), F.col("responsible").alias("_r")).distinct()
    fresh = asks.join(present, (asks["note_id"] == present["_i"]) & (asks["employee_id"] == present["_r"]), "left_anti")
    first = fresh.groupBy("note_id", "employee_id").agg(F.min_by(F.struct("seq", "ts"), "seq").alias("by"))
    return first.select(
        F.col("note_id").alias("invoiceid"),
        F.col("employee_id").alias("responsible"),
        F.col("employee_id").alias("granted_access"),
        F.col("by.ts").cast("timestamp_ntz").alias("when_granted"),
        F.col("by.seq").alias("_seq"),
    )


def insert_notes(db: Db, requests: DataFrame, start_log_id: int) -> dict[str, DataFrame]:
    """Create or extend notes from flat note-view requests.

    Each request resolves partner, part and employee by name and reads its date and quantity;
    any miss rejects it and it writes nothing. Accepted requests merge header, line and assignment.
    """
    fields = note_insert_fields(db, requests)
    required = ["_name", "_date_text", "_type", "_qty_text", *[f"_{c}" for c in EMPLOYEE_NAME_FIELDS]]
    missing = None
    for c in required:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    bad = F.col("date_time").isNull() | F.col("quantity").isNull() | (F.col("_id_text").isNotNull() & F.col("supplied_id").isNull())
    unknown = F.col("counteragent_id").isNull() | F.col("detail_id").isNull() | F.col("employee_id").isNull()
    reason = F.when(missing, F.lit("missing_required")).when(bad, F.lit("bad_value")).when(unknown, F.lit("unknown_reference"))
    tagged = materialize(fields.withColumn("reason", reason))
    ok = tagged.filter(F.col("reason").isNull())
    actions = materialize(header_actions(ok, db["invoice"]))
    header_table = merged_headers(db["invoice"], actions)
    # Header audit: before is the stored row or the previous request's header for that note.
    stored = db["invoice"].select(*[F.col(c).alias(f"s_{c}") for c in NOTE_COLS]).dropDuplicates(["s_invoice_id"])
    w = Window.partitionBy("note_id").orderBy("seq")
    head = F.struct(
        F.col("note_id").alias("invoice_id"),
        F.col("counteragent_id").alias("counteragentid"),
        F.col("date_time").alias("date_time"),
        F.col("type_invoice").alias("type_invoice"),
        F.col("status").alias("status"),
    )
    hsteps = actions.join(stored, actions["note_id"] == stored["s_invoice_id"], "left").withColumn("after", head)
    hsteps = hsteps.withColumn(
        "before",
        F.when(F.row_number().over(w) == 1, F.when(F.col("s_invoice_id").isNotNull(), _row("invoice", "s_"))).otherwise(
            F.lag("after", 1).over(w)
        ),
    )
    staged = [
        stage_audit(hsteps.filter(F.col("before").isNull()), "invoice", "INSERT", [F.col("seq"), F.lit(0), F.lit(0)], None, F.col("after"), F.col("ts")),
        stage_audit(hsteps.filter(F.col("before").isNotNull()), "invoice", "UPDATE", [F.col("seq"), F.lit(0), F.lit(0)], F.col("before"), F.col("after"), F.col("ts")),
    ]
    # Lines: a request's quantity adds to every stored line of its (note, part), else makes a line.
    asks = actions.select("seq", "ts", "note_id", "detail_id", "employee_id", F.col("quantity").cast("bigint").alias("q"))
    lw = Window.partitionBy("note_id", "detail_id").orderBy("seq")
    running = asks.withColumn("_upto", F.sum("q").over(lw.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_first", F.row_number().over(lw) == 1
    )
    lines = db["invoice_detail"]
    lsteps = running.join(lines, (running["note_id"] == lines["invoiceid"]) & (running["detail_id"] == lines["detailid"]), "left")
    lsteps = materialize(
        lsteps.withColumn("_line", F.row_number().over(Window.partitionBy("seq").orderBy("quantity")))
        .withColumn("_made", F.col("_first") & F.col("invoiceid").isNull())
        .withColumn("_after", F.col("_upto") + F.when(F.col("invoiceid").isNull(), F.lit(0)).otherwise(F.col("quantity")))
    )

    def line_of(q: Column) -> Column:
        return F.struct(F.col("note_id").alias("invoiceid"), F.col("detail_id").alias("detailid"), q.cast("int").alias("quantity"))

    line_order = [F.col("seq"), F.lit(1), F.col("_line")]
    after = line_of(F.col("_after"))
    staged.append(stage_audit(lsteps.filter("_made"), "invoice_detail", "INSERT", line_order, None, after, F.col("ts")))
    staged.append(stage_audit(lsteps.filter("not _made"), "invoice_detail", "UPDATE", line_order, line_of(F.col("_after") - F.col("q")), after, F.col("ts")))
    totals = asks.groupBy("note_id", "detail_id").agg(F.sum("q").alias("_add"))
    same_pair = (lines["invoiceid"] == totals["note_id"]) & (lines["detailid"] == totals["detail_id"])
    extended = lines.join(totals, same_pair, "left").select(
        "invoiceid", "detailid", F.when(F.col("_add").isNotNull(), (F.col("quantity") + F.col("_add")).cast("int")).otherwise(F.col("quantity")).alias("quantity")
    )
    new_pairs = totals.join(lines, same_pair, "left_anti")
    line_table = extended.unionByName(new_pairs.select(F.col("note_id").alias("invoiceid"), F.col("detail_id").alias("detailid"), F.col("_add").cast("int").alias("quantity")))
    # Assignments: added unless present, by the first request asking for the pair.
    added = _new_assignments(db, asks)
    staged.append(stage_audit(added, "invoice_employee", "INSERT", [F.col("_seq"), F.lit(2), F.lit(0)], None, _row("invoice_employee"), F.col("when_granted")))
    outcomes = tagged.join(actions.select("seq", "note_id"), "seq", "left").select(
        "seq",
        F.coalesce(F.col("reason"), F.lit("applied")).alias("outcome"),
        "counteragent_id",
        "detail_id",
        "employee_id",
        "date_time",
        "type_invoice",
        "status",
    )
    return {
        "tables": {"invoice": header_table, "invoice_detail": line_table},
        "appended": {"invoice_employee": added.select(*S.INVOICE_EMPLOYEE.columns)},
        "audit": number_audit(union_all(staged), start_log_id),
        "outcomes": outcomes,
    }


# ---------------------------------------------------------------------------------------------
# Flag edits through the note view


LABEL_FIELDS = ("type_invoice_text", "status_text")
FLAG_FIELDS = ("type_invoice_text", "status_text", "type_invoice_bool", "status_bool")
IGNORED_EDITS = ("type_invoice_bool", "status_bool", "responsible_id")

# A note's pair of flags (type, status) has the number 3 * type + status, each flag being its place here.
FLAG_VALUES = (None, False, True)
UNMATCHED, KEPT = "-", "="

FLAG_FOLD_SCHEMA = "seq long, unit string, kind string, before int, after int"
NOTES_A_BLOCK = 1000  # notes of a unit whose audit rows are written together
AUDIT_ROWS_A_TASK = 1_000_000


def _flags_number(ty: Column, st: Column) -> Column:
    return F.coalesce(ty.cast("int") + 1, F.lit(0)) * 3 + F.coalesce(st.cast("int") + 1, F.lit(0))


def _flags_of(number: str) -> tuple[Column, Column]:
    read = lambda n: F.when(n > 0, n == 2)
    return read(F.floor(F.col(number) / 3)), read(F.col(number) % 3)


def _flag_moves(tests: Column, sets: Column) -> Column:
    """What an edit does to a note, as one character for each pair of flags the note may have.

    UNMATCHED: the edit looks for other labels. KEPT: both labels stay. Else the number of the new pair.
    """
    moves = []
    for ty, st in itertools.product(range(3), repeat=2):
        text = lambda flag: None if FLAG_VALUES[flag] is None else str(FLAG_VALUES[flag]).lower()
        shown = {
            "type_invoice_text": S.TYPE_LABEL_TRUE if FLAG_VALUES[ty] else S.TYPE_LABEL_FALSE,
            "status_text": S.STATUS_LABEL_TRUE if FLAG_VALUES[st] else S.STATUS_LABEL_FALSE,
            "type_invoice_bool": text(ty),
            "status_bool": text(st),
        }
        met = [F.coalesce(tests[f] == F.lit(v).cast("string"), tests[f].isNull()) for f, v in shown.items()]
        relabels = [F.coalesce(sets[f] != shown[f], F.lit(False)) for f in LABEL_FIELDS]
        new = [F.when(r, flags.text_to_boolean(sets[f], f).cast("int") + 1).otherwise(old) for f, r, old in zip(LABEL_FIELDS, relabels, (ty, st))]
        changed = F.when(relabels[0] | relabels[1], (new[0] * 3 + new[1]).cast("string")).otherwise(KEPT)
        moves.append(F.when(functools.reduce(Column.__and__, met), changed).otherwise(UNMATCHED))
    return F.concat(*moves)


def _fold_flags(key, rows: list[dict]) -> list[tuple]:
    """Apply one unit's candidate edits in seq order, leaving out those refused elsewhere.

    Emits, per edit that matches the unit: 'refusal' if it refuses the edit; else, unless that is refused,
    'edit' (a label differs) or 'same', with the numbers of the flags before and after.
    """
    now = int(rows[0]["flags"])
    out = []
    for row in rows:
        move = row["moves"][now]
        if move == UNMATCHED:
            continue
        if move == KEPT and row["differs"]:
            out.append((row["seq"], *key, "refusal", now, now))
        elif not row["refused"]:
            after = now if move == KEPT else int(move)
            out.append((row["seq"], *key, "same" if move == KEPT else "edit", now, after))
            now = after
    return out


def _edit_candidates(view: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(unit, request) pairs that match but for the labels, and the unit of each note.

    Conditions on fields that no edit changes are looked for once each. Notes that meet the same ones and
    have the same flags fare alike under every request, so they are followed as one unit. A request that
    supplies another field is refused if a matched row has a different value there (`differs`): that is so
    unless all matched rows of the unit hold the supplied value.
    """
    fixed = F.map_filter("conds", lambda k, v: ~k.isin(list(FLAG_FIELDS)))
    keyed = materialize(
        accepted.select("seq", "sets", fixed.alias("fixed"), _flag_moves(F.col("conds"), F.col("sets")).alias("moves")).withColumn("tests", tests_key("fixed"))
    )
    named = keyed.select(F.explode(F.map_keys("sets")).alias("f")).distinct().collect()
    others = sorted({r["f"] for r in named} - {*FLAG_FIELDS, *IGNORED_EDITS})
    tests = materialize(keyed.groupBy("tests").agg(F.any_value("fixed").alias("fixed")))
    hits = match_rows(view, tests, "fixed", NOTE_KINDS, ["tests"])
    untested = tests.filter(F.size("fixed") == 0).select("tests")
    if not untested.isEmpty():
        hits = hits.unionByName(view.crossJoin(F.broadcast(untested)))  # one row: no condition
    number = _flags_number(F.col("type_invoice_bool"), F.col("status_bool"))
    bounds = {}
    for i, f in enumerate(others):
        value = canonical_column(F.col(f), NOTE_KINDS[f])
        bounds |= {f"low_{i}": (F.min, value), f"high_{i}": (F.max, value), f"filled_{i}": (F.every, value.isNotNull())}
    met = materialize(
        hits.groupBy("invoice_id", "tests").agg(
            F.min(number).alias("flags"), F.max(number).alias("_high"), *[how(value).alias(c) for c, (how, value) in bounds.items()]
        )
    )
    notes = met.groupBy("invoice_id").agg(F.min("flags").alias("flags"), F.max("_high").alias("_high"), F.sort_array(F.collect_set("tests")).alias("_met"))
    own = F.when(F.col("flags") != F.col("_high"), F.col("invoice_id"))  # an id stored twice, with different flags
    notes = materialize(notes.select("invoice_id", "flags", F.sha2(F.to_json(F.struct("_met", "flags", own.alias("own"))), 256).alias("unit")))
    units = met.drop("flags").join(notes, "invoice_id").groupBy("unit", "tests").agg(
        F.min("flags").alias("flags"), *[how(F.col(c)).alias(c) for c, (how, _) in bounds.items()]
    )
    differs = F.lit(False)
    for i, f in enumerate(others):
        held = F.col(f"filled_{i}") & (F.col(f"low_{i}") == F.col("sets")[f]) & (F.col(f"high_{i}") == F.col("sets")[f])
        differs = differs | (F.col("sets")[f].isNotNull() & ~F.coalesce(held, F.lit(False)))
    n = int(view.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = units.repartition(n, "unit").join(keyed, "tests").select("unit", "seq", "flags", "moves", differs.alias("differs"))
    return pairs, notes.select(F.col("invoice_id").alias("note"), "unit")


def _flag_audit(stored: DataFrame, members: DataFrame, edits: DataFrame, start_log_id: int) -> DataFrame:
    """One UPDATE audit row per edit and note of its unit.

    These can be many more than notes and requests, so little is done for each row: log ids follow from
    the notes that earlier edits updated and the note's place in its unit, and a row image is put
    together from a text made once per note and one made once per edit. Large units are written in blocks.
    """
    placed = positions(members.withColumn("_at", F.struct("unit", "note")), "_at", "_k").drop("_at")
    first = placed.groupBy("unit").agg(F.min("_k").alias("_first"))
    whole = image_of(F.struct(F.col("invoice_id"), "counteragentid", "date_time"), table_columns("invoice")[:3])
    header = stored.dropDuplicates(["invoice_id"]).select(F.col("invoice_id").alias("note"), F.regexp_replace(whole, r"\}$", ",").alias("_header"))
    notes = placed.join(first, "unit").join(header, "note").withColumn("_place", F.col("_k") - F.col("_first"))

    def flags_text(number: str) -> Column:
        ty, st = _flags_of(number)
        return F.regexp_replace(image_of(F.struct(ty.alias("type_invoice"), st.alias("status")), table_columns("invoice")[3:]), r"^\{", "")

    begun = materialize(running_totals(edits.withColumn("_at", F.struct("seq", "unit")), "_at", "notes", "_before").drop("_at"))
    blocks = F.sequence(F.lit(0), F.floor((F.col("notes") - 1) / NOTES_A_BLOCK).cast("int"))
    begun_blocks = begun.select("unit", "ts", "_before", flags_text("before").alias("_old"), flags_text("after").alias("_new"), F.explode(blocks).alias("_block"))
    total = begun.agg(F.sum("notes")).first()[0] or 0
    n = max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // AUDIT_ROWS_A_TASK + 1)
    at = ["unit", "_block"]
    notes = notes.withColumn("_block", F.floor(F.col("_place") / NOTES_A_BLOCK).cast("int")).repartition(n, *at)
    return notes.join(begun_blocks.repartition(n, *at).hint("merge"), at).select(
        (F.lit(int(start_log_id)) + F.col("_before") + F.col("_place") + 1).alias("log_id"),
        F.lit("invoice").alias("table_name"),
        F.lit("UPDATE").alias("action_type"),
        F.col("note").alias("record_id"),
        F.col("ts").cast("timestamp_ntz").alias("action_time"),
        F.concat("_header", "_old").alias("old_values"),
        F.concat("_header", "_new").alias("new_values"),
    )


def flag_edits(db: Db, requests: DataFrame, start_log_id: int) -> dict[str, DataFrame]:
    """Change note type and status through their labels; other edits fail or are dropped.

    Typed text compares exactly. A value that cannot be read differs from every stored one. The
    outcomes hold, per request, the notes it matched and those whose flags it changed. The work grows with
    the notes and the requests, and with the rows that the audit log gets.
    """
    parsed = parse_requests(requests, NOTE_KINDS, keep_unreadable=True, partner_quotes=False)
    accepted = parsed.filter(F.col("reason").isNull() & ~F.col("never"))
    candidates, members = _edit_candidates(requested_view(db, accepted), accepted)
    pairs = materialize(candidates)
    # edits of other fields alone are refused whatever the labels are; the rest follows from the labels at that moment
    plain = F.col("differs") & (F.col("moves") == KEPT * len(FLAG_VALUES) ** 2)
    refused = materialize(pairs.filter(plain).select("seq", F.lit(True).alias("refused")).distinct())
    while True:
        marked = pairs.join(refused, "seq", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))
        folded = materialize(fold_groups(marked, ["unit"], ["seq"], _fold_flags, FLAG_FOLD_SCHEMA))
        found = materialize(folded.filter(F.col("kind") == "refusal").select("seq", F.lit(True).alias("refused")).distinct())
        if found.exceptAll(refused).isEmpty() and refused.exceptAll(found).isEmpty():
            break
        refused = found
    edits = folded.filter(F.col("kind") == "edit")
    size = materialize(members.groupBy("unit").agg(F.count(F.lit(1)).alias("notes")))
    final = members.join(edits.groupBy("unit").agg(F.max_by("after", "seq").alias("after")), "unit")
    inv = db["invoice"]
    ty, st = _flags_of("after")
    edited = F.col("after").isNotNull()
    table = inv.join(final, inv["invoice_id"] == final["note"], "left").select(
        "invoice_id",
        "counteragentid",
        "date_time",
        F.when(edited, ty).otherwise(F.col("type_invoice")).alias("type_invoice"),
        F.when(edited, st).otherwise(F.col("status")).alias("status"),
    )
    audit = _flag_audit(inv, members, edits.join(accepted.select("seq", "ts"), "seq").join(size, "unit"), start_log_id)
    rejects = parsed.filter(F.col("reason").isNotNull()).select("seq", "reason").unionByName(
        refused.select("seq", F.lit("field_not_editable").alias("reason"))
    )
    reach = folded.filter(F.col("kind") != "refusal").join(size, "unit").groupBy("seq").agg(
        F.sum("notes").alias("matched"), F.sum(F.when(F.col("before") != F.col("after"), F.col("notes")).otherwise(0)).alias("changed")
    )
    rejected = F.col("reason").isNotNull()
    outcomes = parsed.select("seq").join(rejects, "seq", "left").join(reach, "seq", "left").select(
        "seq",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("applied")).alias("outcome"),
        *[F.when(rejected, F.lit(0)).otherwise(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("matched", "changed")],
    )
    return {"table": table, "audit": audit, "rejects": rejects, "outcomes": outcomes}


def judge_edits_by_role(db: Db, requests: DataFrame) -> DataFrame:
    """Accept or refuse note-view edits by role, each judged on the tables as given.

    A manager's edits are accepted. A clerk's are, if every note they match gets another status; a
    stored status of null counts as not differing. Anyone else's are refused, as are edits
    without a condition or with an unreadable one. Returns seq, accepted and the notes matched.
    """
    parsed = parse_requests(requests, NOTE_KINDS, need_values=False, keep_unreadable=True, partner_quotes=False)
    judged = parsed.filter(F.col("reason").isNull() & F.col("login").isin("clerk", "manager"))
    usable = judged.filter(~F.col("never")).withColumn("tests", tests_key("conds"))
    tests = materialize(usable.groupBy("tests").agg(F.any_value("conds").alias("conds")))
    hits = match_rows(requested_view(db, tests), tests, "conds", NOTE_KINDS, ["tests"])
    all_are = lambda status: F.every(F.coalesce(F.col("status_bool") == status, F.lit(False)))
    found = hits.groupBy("tests").agg(F.count_distinct("invoice_id").alias("_notes"), all_are(True).alias("_done"), all_are(False).alias("_open"))
    wanted = flags.text_to_boolean(F.col("sets")["status_text"], "status")
    moves = F.coalesce(F.when(wanted, F.col("_open")).when(~wanted, F.col("_done")), F.lit(False))
    reach = usable.join(found, "tests").select("seq", "_notes", moves.alias("_moves")).dropDuplicates(["seq"])
    accepted = F.col("_judged").isNotNull() & ((F.col("login") == "manager") | F.coalesce("_moves", F.lit(True)))
    return (
        parsed.select("seq", "login")
        .join(judged.select("seq", F.lit(True).alias("_judged")), "seq", "left")
        .join(reach, "seq", "left")
        .withColumn("accepted", F.coalesce(accepted, F.lit(False)))
        .select("seq", "accepted", F.when(F.col("accepted"), F.coalesce("_notes", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("notes"))
    )


# ---------------------------------------------------------------------------------------------
# Older helpers: defaults for new notes, and splitting flat rows that carry ids


def fill_invoice_defaults(db: Db, new_notes: DataFrame, now: dt.datetime) -> dict[str, DataFrame]:
    """Give each new note one line of 10 of the lowest part id, and employee 1 granted by 2."""
    first_part = db["details"].agg(F.min("detail_id")).first()[0]
    notes = new_notes.select(F.col("invoice_id")).distinct()
    lines = notes.select(
        F.col("invoice_id").alias("invoiceid"), F.lit(first_part).cast("bigint").alias("detailid"), F.lit(10).alias("quantity")
    )
    assigns = notes.select(
        F.col("invoice_id").alias("invoiceid"),
        F.lit(1).cast("bigint").alias("responsible"),
        F.lit(2).cast("bigint").alias("granted_access"),
        F.lit(now).cast("timestamp_ntz").alias("when_granted"),
    )
    return {"invoice_detail": lines, "invoice_employee": assigns}


def split_flat_rows(flat: DataFrame, start_id: int) -> dict[str, DataFrame]:
    """Split flat rows carrying part, employee, grantor and grant time into header, line and
    assignment rows of new notes (one per distinct source note, ids above `start_id`), unmerged.

    `line` and `grant` number the equal lines and assignments of a note, which stay apart."""
    sources = flat.select("invoice_id").distinct()
    ids = assign_ids(sources, start_id, "invoice_id", "_new")
    rows = flat.join(ids, "invoice_id").withColumn("invoice_id", F.col("_new")).drop("_new")
    header = rows.select(*NOTE_COLS).distinct()
    lines = rows.select(F.col("invoice_id").alias("invoiceid"), "detailid", "quantity", "line").distinct().drop("line")
    assigns = rows.select(F.col("invoice_id").alias("invoiceid"), "responsible", "granted_access", "when_granted", "grant").distinct().drop("grant")
    return {"invoice": header, "invoice_detail": lines, "invoice_employee": assigns, "flat": rows.drop("line", "grant")}


def full_edits(db: Db, requests: DataFrame, start_log_id: int) -> dict:
    """Older note edit through the view, by names: rewrite the header fields a request supplies, the
    quantity of the named part's line (of each matched line's part type, if it names none), and put the
    named employee, granted by themselves at the request's time, in place of the note's assignments.

    A request edits the notes whose view rows meet its conditions; these compare with the view as it was
    before the batch. Later requests overwrite earlier ones field by field, and the audit has the change
    from before the batch to after it. A request is refused as missing_required, bad_value,
    unknown_reference (a name nobody has) or unmatched. Returns `tables`, `rejects` and `audit`.
    """
    parsed = parse_requests(requests, NOTE_KINDS)
    given = lambda field: F.col("sets")[field]
    named = parsed.select(
        "seq", "ts", "conds", "never", "reason",
        given("counteragent_name").alias("_partner"),
        given("type_detail").alias("_type"),
        parse_datetime(given("date_time")).alias("date_time"),
        flags.text_to_boolean(given("type_invoice_text"), "type").alias("type_invoice"),
        flags.text_to_boolean(given("status_text"), "status").alias("status"),
        given("quantity").cast("int").alias("new_quantity"),
        *[given(f).alias(f"_{c}") for c, f in EMPLOYEE_NAME_FIELDS.items()],
    )
    partners = lowest_id_by(db["counteragent"], ["counteragent_name"], "counteragent_id").withColumnRenamed("counteragent_name", "_partner")
    parts = lowest_id_by(db["details"], ["type_detail"], "detail_id").withColumnRenamed("type_detail", "_type")
    names = [f"_{c}" for c in EMPLOYEE_NAME_FIELDS]
    staff = lowest_id_by(db["employee"], list(EMPLOYEE_NAME_FIELDS), "employee_id").withColumnsRenamed({c: f"_{c}" for c in EMPLOYEE_NAME_FIELDS})
    found = named.join(partners, "_partner", "left").join(parts, "_type", "left").join(staff, names, "left")
    unknown = (
        (F.col("_partner").isNotNull() & F.col("counteragent_id").isNull())
        | (F.col("_type").isNotNull() & F.col("detail_id").isNull())
        | (F.coalesce(*names).isNotNull() & F.col("employee_id").isNull())
    )
    found = materialize(found.withColumn("reason", F.coalesce("reason", F.when(unknown, F.lit("unknown_reference")))))
    # requests with the same conditions edit the same notes, so what these notes get is settled before they are looked for
    open_requests = materialize(found.filter(F.col("reason").isNull() & ~F.col("never")).withColumn("tests", tests_key("conds")))
    tests = materialize(open_requests.groupBy("tests").agg(F.any_value("conds").alias("conds")))
    hits = materialize(match_rows(requested_view(db, tests), tests, "conds", NOTE_KINDS, ["tests"]).select("tests", "invoice_id", "type_detail").distinct())

    fields = {"counteragentid": "counteragent_id", "date_time": "date_time", "type_invoice": "type_invoice", "status": "status"}
    given_any = F.coalesce(*[F.col(c).cast("string") for c in fields.values()]).isNotNull()
    latest = lambda c, when: F.max_by(F.struct("seq", c), F.when(when, F.col("seq")))
    merged = open_requests.groupBy("tests").agg(
        latest("ts", given_any).alias("_by"),
        *[latest(c, F.col(c).isNotNull()).alias(f"_n_{to}") for to, c in fields.items()],
        F.max_by(F.struct("seq", "ts", "employee_id"), F.when(F.col("employee_id").isNotNull(), F.col("seq"))).alias("_who"),
    )
    edits = materialize(hits.select("tests", "invoice_id").distinct().join(merged, "tests"))
    last = edits.filter(F.col("_by").isNotNull()).groupBy("invoice_id").agg(
        F.max("_by.seq").alias("_last"), F.max_by("_by.ts", "_by.seq").alias("_time"),
        *[F.max_by(f"_n_{to}.{c}", f"_n_{to}.seq").alias(f"_n_{to}") for to, c in fields.items()],
    )
    new = F.struct("invoice_id", *[F.coalesce(f"_n_{c}", c).alias(c) for c in fields])
    headers = db["invoice"].join(last, "invoice_id").select(F.col("invoice_id").alias("_note"), F.col("_last").alias("_by"), "_time", new.alias("new"))
    who = edits.filter(F.col("_who").isNotNull()).groupBy("invoice_id").agg(F.max_by("_who", "_who.seq").alias("w"))
    grant = F.struct(
        F.col("invoice_id").alias("invoiceid"), F.col("w.employee_id").alias("responsible"),
        F.col("w.employee_id").alias("granted_access"), F.col("w.ts").cast("timestamp_ntz").alias("when_granted"),
    )
    assigned = who.select(F.col("invoice_id").alias("_note"), F.col("w.seq").alias("_by"), F.col("w.ts").alias("_time"), grant.alias("new"))

    # a request that names a part edits that part's line, else the lines of the part types it matched
    own_type = parts.toDF(*["type_detail" if c == "_type" else "_own_part" for c in parts.columns])
    asked = open_requests.filter(F.col("new_quantity").isNotNull()).groupBy("tests", "detail_id").agg(
        F.max_by(F.struct("seq", "ts", "new_quantity"), "seq").alias("q")
    )
    amounts = (
        hits.join(asked, "tests")
        .join(own_type, "type_detail", "left")
        .groupBy(F.col("invoice_id").alias("invoiceid"), F.coalesce("detail_id", "_own_part").alias("detailid"))
        .agg(F.max_by("q", "q.seq").alias("q"))
    )
    lines = db["invoice_detail"].select("invoiceid", "detailid", "quantity")
    line = lambda quantity: F.struct("invoiceid", "detailid", F.col(quantity).alias("quantity"))
    touched = with_copies(lines.join(amounts, ["invoiceid", "detailid"], "left_semi"), lines.columns).join(amounts, ["invoiceid", "detailid"])
    touched = materialize(touched.select(line("quantity").alias("old"), line("q.new_quantity").alias("new"), "q.seq", "q.ts", "_copy"))
    order = [F.col("seq"), F.lit(1), F.col("old.invoiceid"), F.lit(False), F.to_json("old"), F.col("_copy")]
    staged = [stage_audit(touched, "invoice_detail", "UPDATE", order, F.col("old"), F.col("new"), F.col("ts"))]
    tables = {"invoice_detail": lines.join(amounts, ["invoiceid", "detailid"], "left_anti").unionByName(touched.select("new.*"))}
    for place, table, edited in ((0, "invoice", headers), (2, "invoice_employee", assigned)):
        tables[table], audit = _rewrite_rows(db[table], table, edited, place)
        staged += audit
    reached = open_requests.join(hits, "tests", "left_semi").select("seq", F.lit(True).alias("_reached")).distinct()
    reason = F.coalesce("reason", F.when(F.col("_reached").isNull(), F.lit("unmatched")))
    return {
        "tables": tables,
        "rejects": found.join(reached, "seq", "left").select("seq", reason.alias("reason")).filter(F.col("reason").isNotNull()),
        "audit": number_audit(union_all(staged), start_log_id),
    }


def _rewrite_rows(stored: DataFrame, table: str, edited: DataFrame, place: int) -> tuple[DataFrame, list[DataFrame]]:
    """Put one row in place of all rows a note has in `table`; the table afterwards and audit rows to number.

    `edited` has a row per note: _note, _by (the edit's number), _time and new (the row). The first of
    the note's rows is logged as updated, the others as deleted; `place` orders the tables of one edit.
    """
    note, *rest = S.TABLES[table].columns
    stored = stored.select(note, *rest)
    touched = with_copies(stored.join(edited, stored[note] == edited["_note"], "left_semi"), stored.columns)
    touched = touched.select(F.col(note).alias("_note"), F.struct(*stored.columns).alias("old"), "_copy")
    row = F.struct("old", "_copy")
    first = touched.groupBy("_note").agg(F.min(row).alias("_first"))
    changes = materialize(touched.join(first, "_note").join(edited, "_note").withColumn("_kept", row.eqNullSafe(F.col("_first"))))
    order = [F.col("_by"), F.lit(place), F.col("_note"), ~F.col("_kept"), F.to_json("old"), F.col("_copy")]
    audit = [
        stage_audit(changes.filter("_kept"), table, "UPDATE", order, F.col("old"), F.col("new"), F.col("_time")),
        stage_audit(changes.filter("not _kept"), table, "DELETE", order, F.col("old"), None, F.col("_time")),
    ]
    return stored.join(edited, stored[note] == edited["_note"], "left_anti").unionByName(edited.select("new.*")), audit


def full_edits_by_id(db: Db, edits: DataFrame, start_log_id: int, now: dt.datetime) -> dict:
    """Oldest full note edit: a flat row of ids and values replaces a note's header, lines and assignments.

    Edits take effect by rising edit_id. A note keeps being seen through the oldest view once it is, so
    only the last accepted edit of each note leaves a trace, in the tables and in the audit. An edit is
    refused as missing_required (a null value), unknown_reference (no such partner, part or employee) or
    unmatched (the view doesn't show the note). Returns the tables, the edits in force (`applied`),
    `rejects` and `audit`: the first line and assignment of a note are updated, its others deleted.
    """
    values = ["counteragentid", "date_time", "type_invoice", "status", "detailid", "quantity", "responsible", "granted_access", "when_granted"]
    known = {
        "counteragentid": db["counteragent"].select("counteragent_id"),
        "detailid": db["details"].select("detail_id"),
        "responsible": db["employee"].select("employee_id"),
        "granted_access": db["employee"].select("employee_id"),
    }
    lines, assigns = db["invoice_detail"], db["invoice_employee"]
    judged = edits.select("edit_id", "invoice_id", *values)
    for column, ids in known.items():
        ids = ids.distinct().toDF("_id").withColumn(f"_knows_{column}", F.lit(True))
        judged = judged.join(ids, judged[column] == ids["_id"], "left").drop("_id")
    shown = (
        db["invoice"].select("invoice_id")
        .join(lines.join(db["details"], lines["detailid"] == db["details"]["detail_id"], "left_semi").select(F.col("invoiceid").alias("invoice_id")), "invoice_id", "left_semi")
        .join(assigns.join(db["employee"], assigns["responsible"] == db["employee"]["employee_id"], "left_semi").select(F.col("invoiceid").alias("invoice_id")), "invoice_id", "left_semi")
        .withColumn("_shown", F.lit(True))
    )
    missing = functools.reduce(Column.__or__, [F.col(c).isNull() for c in values])
    unknown = functools.reduce(Column.__or__, [F.col(f"_knows_{c}").isNull() for c in known])
    reason = (
        F.when(missing, F.lit("missing_required")).when(unknown, F.lit("unknown_reference")).when(F.col("_shown").isNull(), F.lit("unmatched"))
    )
    judged = materialize(judged.join(shown, "invoice_id", "left").select("edit_id", "invoice_id", *values, reason.alias("reason")))
    last = judged.filter(F.col("reason").isNull()).groupBy("invoice_id").agg(F.max_by(F.struct("edit_id", *values), "edit_id").alias("e"))
    applied = materialize(last.select("invoice_id", "e.*"))

    tables, staged = {}, []
    for place, table in enumerate(("invoice", "invoice_detail", "invoice_employee")):
        note, *rest = S.TABLES[table].columns
        new = F.struct(F.col("invoice_id").alias(note), *rest)
        edited = applied.select(F.col("invoice_id").alias("_note"), F.col("edit_id").alias("_by"), F.lit(now).alias("_time"), new.alias("new"))
        tables[table], audit = _rewrite_rows(db[table], table, edited, place)
        staged += audit
    return {
        "tables": tables,
        "applied": applied,
        "rejects": judged.filter(F.col("reason").isNotNull()).select("edit_id", "invoice_id", "reason"),
        "audit": number_audit(union_all(staged), start_log_id),
    }
